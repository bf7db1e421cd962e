"""List, stream and parse folders of CSV exports.

Exports differ in their columns and column order, but Spark's CSV reader applies one schema to all
files. Lines are therefore read as raw text, in parallel splits, and joined to their own file's
header, which is read from the first few bytes of the file.

An export is a top-level file ``NAME.csv``, identified by its exact file name. It may also be a
folder ``NAME.csv`` of part files ``part-00000``, ``part-00001``, ... that each start with the
header. This multipart format supports exports that are too large for a single writer, or whose
name is not valid in a path: percent-encoding is decoded only in the names of these folders.
"""

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce
from itertools import chain
from typing import NamedTuple, Self
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr, lower, struct, transform

from emberline.functions.csv_fields import (
    is_blank,
    parse_double,
    nullify_missing,
    split_fields,
    to_exact_int,
)
from emberline.functions.values import nullify_non_finite
from emberline.operators.joins import lookup_join
from emberline.schema import COORDINATE_COLUMNS, DETECTION_TYPES, MEASURE_COLUMNS
from emberline.sources.folders import Folder, escape_glob_path
from emberline.sources.text_lines import read_header, read_lines
from emberline.tuning import BROADCAST_BYTES
from emberline.workspace import new_folder

# The second alternative matches the percent-encoded name of an export called just ".csv".
_EXPORT_GLOB = "{*.csv,%2Ecsv}"

# Spark's readers skip files whose names start with these prefixes.
_HIDDEN_FILE_PREFIXES = ("_", ".")

# Sort key for the lines within one export; the values are only meaningful for ordering.
LINE_POSITION_TYPE = "struct<part: bigint, split_start: bigint, line: bigint>"

_PART_FILE_PATTERN = r"([^/]*)/part-([0-9]+)"
_CONCURRENT_HEADER_READS = 16
_FILE_METADATA_TYPE = pa.struct(
    {
        "uri": pa.string(),
        "source_file": pa.string(),
        "part": pa.int64(),
        "header": pa.string(),
        "header_line": pa.int64(),
    }
)


class _ExportFile(NamedTuple):
    export: str
    part: int
    folder: Folder
    name: str


def list_exports(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Map each export name in a folder to the relative paths of its files."""
    source_dir = Folder(spark, folder)
    if not source_dir.has():
        raise FileNotFoundError(f"There is no folder {source_dir.path}")
    return _group_files_by_export(
        source_dir.files("*.csv"), source_dir.files(f"{_EXPORT_GLOB}/part-*")
    )


def list_arrived_exports(paths_df: DataFrame, folder: str) -> dict[str, list[str]]:
    """Map each export name in a :func:`watch_exports` micro-batch to its relative file paths.

    If any part file is in the batch, all parts of its export are listed. The stream never reports
    hidden files, so they are always included.
    """
    source_dir = Folder(paths_df.sparkSession, folder)
    batch_files = [source_dir.name_of(row.path) for row in paths_df.collect()]
    hidden_files = source_dir.files(f"[{''.join(_HIDDEN_FILE_PREFIXES)}]*")
    single_files = [
        name
        for name in batch_files + hidden_files
        if "/" not in name and name.endswith(".csv")
    ]
    multipart_dirs = {
        match[1]
        for name in batch_files
        if (match := re.fullmatch(_PART_FILE_PATTERN, name))
    }
    part_files = (
        source_dir.files(f"{escape_glob_path(name)}/part-*") for name in multipart_dirs
    )
    return _group_files_by_export(single_files, chain.from_iterable(part_files))


def watch_exports(spark: SparkSession, folder: str, files_per_batch: int) -> DataFrame:
    """Stream the paths of new files in an export folder, for :func:`list_arrived_exports`.

    File contents are not read. Streaming lines directly is unsafe: if any file name contains a
    character such as ``[``, Spark duplicates all the files in that batch.
    """
    return (
        spark.readStream.format("binaryFile")
        .schema(
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        .option("maxFilesPerTrigger", files_per_batch)
        # Files moved into the folder keep their modification time, so never skip a file by age.
        .option("maxFileAge", "36500d")
        .load(f"{escape_glob_path(folder)}/{_EXPORT_GLOB}")
        .select("path")
    )


@dataclass(frozen=True)
class Exports:
    """The headers (one row per file) and data lines of a set of export files."""

    headers: DataFrame
    lines: DataFrame

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> Self:
        """Read all exports in a folder."""
        return cls.from_listing(spark, folder, list_exports(spark, folder))

    @classmethod
    def from_listing(
        cls, spark: SparkSession, folder: str, listing: Mapping[str, Sequence[str]]
    ) -> Self:
        """Read the exports in ``listing``, a subset of the result of :func:`list_exports`."""
        files = list(_iter_readable_files(spark, Folder(spark, folder), listing))
        with ThreadPoolExecutor(_CONCURRENT_HEADER_READS) as pool:
            file_headers = list(
                zip(files, pool.map(lambda f: read_header(f.folder, f.name), files))
            )
        rows = [
            (
                file.folder.uri(file.name),
                file.export,
                file.part,
                header.text,
                header.line,
            )
            for file, header in file_headers
        ]
        file_metadata = pa.Table.from_struct_array(pa.array(rows, _FILE_METADATA_TYPE))
        headers_df = _with_header_columns(spark.createDataFrame(file_metadata))

        paths_by_sep: dict[str, list[str]] = {"\n": []}
        for file, header in file_headers:
            paths_by_sep.setdefault(header.line_end, []).append(
                file.folder.child(file.name)
            )
        text_df = reduce(
            DataFrame.union,
            (read_lines(spark, paths_by_sep[sep], sep) for sep in paths_by_sep),
        )
        non_blank_df = text_df.filter(~is_blank("line_text"))
        if file_metadata.nbytes <= BROADCAST_BYTES.value(spark):
            joined_df = non_blank_df.join(broadcast(headers_df), "uri", "left")
        else:
            joined_df = lookup_join(non_blank_df, headers_df, ["uri"])
        header_line_expr = (
            "coalesce(header_line, raise_error('No header is known for ' || uri))"
        )
        lines_df = joined_df.filter(
            f"line != {header_line_expr} OR split_start > 0"
        ).withColumns(
            {
                "line_position": struct("part", "split_start", "line"),
                "fields": split_fields(col("line_text")),
            }
        )
        return cls(headers_df, lines_df)

    def parsed(self) -> DataFrame:
        """Parse the data lines into the twelve typed detection columns.

        ``text_<column>`` holds each column's raw field, or null if it is missing. Unparseable
        numbers become null; all other text is preserved verbatim.
        """
        numeric_columns = (*MEASURE_COLUMNS, *COORDINATE_COLUMNS)
        raw_fields = {
            f"text_{name}": expr(f"get(fields, index_of_{name})")
            for name in DETECTION_TYPES
        }
        parsed_values = {
            name: (
                parse_double(f"text_{name}")
                if name in numeric_columns
                else col(f"text_{name}")
            )
            for name in DETECTION_TYPES
        }
        cleaned_numbers = {
            name: (
                to_exact_int(name)
                if DETECTION_TYPES[name] == "int"
                else nullify_non_finite(name)
            )
            for name in numeric_columns
        }
        return (
            self.lines.withColumns(raw_fields)
            .withColumns({name: nullify_missing(name) for name in raw_fields})
            .withColumns(parsed_values)
            .withColumns(cleaned_numbers)
        )

    def detections(self) -> DataFrame:
        """Return one raw detection per data line, with ``source_file`` and ``line_position``."""
        return self.parsed().select("source_file", *DETECTION_TYPES, "line_position")


def _group_files_by_export(
    single_files: Iterable[str], part_files: Iterable[str]
) -> dict[str, list[str]]:
    exports = {name: [name] for name in single_files}
    for file in part_files:
        if match := re.fullmatch(_PART_FILE_PATTERN, file):
            files = exports.setdefault(unquote(match[1]), [])
            if files and not files[0].startswith(f"{match[1]}/"):
                raise ValueError(f"{files[0]} and {match[1]} name the same export")
            files.append(file)
    return exports


def _iter_readable_files(
    spark: SparkSession, folder: Folder, listing: Mapping[str, Sequence[str]]
) -> Iterator[_ExportFile]:
    """Yield each export's files, copying hidden ones to the workspace so Spark can read them."""
    for export, names in listing.items():
        for name in names:
            if match := re.fullmatch(_PART_FILE_PATTERN, name):
                yield _ExportFile(export, int(match[2]), folder, name)
            elif name.startswith(_HIDDEN_FILE_PREFIXES):
                copy = _ExportFile(
                    export,
                    0,
                    Folder(spark, new_folder(spark, "unhidden")),
                    "export.csv",
                )
                folder.copy(name, copy.folder, copy.name)
                yield copy
            else:
                yield _ExportFile(export, 0, folder, name)


def _with_header_columns(files_df: DataFrame) -> DataFrame:
    """Split each file's ``header`` into column names and add the index of each detection column."""
    index_exprs = (
        f"int(array_position(lowered, '{name}')) - 1 index_of_{name}"
        for name in DETECTION_TYPES
    )
    return (
        files_df.withColumn("column_names", split_fields(col("header")))
        .withColumn("lowered", transform("column_names", lower))
        .selectExpr(
            "* EXCEPT (header, lowered)", "size(lowered) AS header_width", *index_exprs
        )
    )
