"""Unpack exports that are delivered as a table of lines instead of as files."""

import re
import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from emberline.functions.csv_fields import is_blank
from emberline.operators.joins import LookupTable
from emberline.operators.running import SUM, with_running_aggregates
from emberline.sources.folders import Folder
from emberline.tuning import LINES_PER_PART


def unpack_exports(archive_df: DataFrame, folder: str) -> list[str]:
    """Write the exports in an archive (``file_path``, ``line_id``, ``line_text``) as files.

    Only top-level ``.csv`` paths are exports; all other paths are ignored. Large exports are
    written by multiple tasks in the multipart format described in :mod:`emberline.sources.exports`,
    which is also used for names that need percent-encoding. Returns the folder's new entry names.
    """
    lines_df = archive_df.filter(
        "endswith(file_path, '.csv') AND NOT contains(file_path, '/')"
    )
    target_dir = Folder(archive_df.sparkSession, folder)
    staging_dir = Folder(
        archive_df.sparkSession, target_dir.child(f"_unpacking-{uuid.uuid4().hex}")
    )
    (
        _split_into_parts(lines_df.select("file_path", "line_id", "line_text"))
        .repartition("file_path", "part")
        .sortWithinPartitions("file_path", "part", "line_id")
        .drop("line_id")
        .write.partitionBy("file_path", "part")
        .option("maxRecordsPerFile", 0)
        .text(staging_dir.path)
    )

    exports = _list_staged_parts(staging_dir)
    for name, parts in exports.items():
        is_single_file = len(parts) == 1 and "%" not in name
        for part, file in parts.items():
            staging_dir.move(
                file,
                target_dir.child(name if is_single_file else f"{name}/part-{part:05d}"),
            )
    return list(exports)


def _split_into_parts(lines_df: DataFrame) -> DataFrame:
    """Assign each line a ``part`` number, replicating a large export's header to every part."""
    max_lines = LINES_PER_PART.value(lines_df.sparkSession)
    non_blank_df = lines_df.filter(~is_blank("line_text"))
    large_exports = LookupTable(
        non_blank_df.groupBy("file_path").count().filter(f"count > {max_lines}"),
        ["file_path"],
    )
    if large_exports.is_empty():
        return lines_df.withColumn("part", lit(0))

    large_exports_df = large_exports.attach_to(non_blank_df, "inner").withColumn(
        "lines", lit(1)
    )
    numbered_df = with_running_aggregates(
        large_exports_df, ["file_path"], ["line_id"], {"lines": SUM}
    )
    line_part = f"(running_lines - 1) DIV {max_lines}"
    last_part = f"(count - 1) DIV {max_lines}"
    parts_expr = (
        f"sequence({line_part}, if(running_lines = 1, {last_part}, {line_part}))"
    )
    return numbered_df.selectExpr(
        *lines_df.columns, f"explode({parts_expr}) AS part"
    ).unionByName(
        large_exports.attach_to(lines_df, "left_anti").withColumn("part", lit(0))
    )


def _list_staged_parts(staging_dir: Folder) -> dict[str, dict[int, str]]:
    """Map each export's target name to its staged files, keyed by part number."""
    exports: dict[str, dict[int, str]] = {}
    for file in staging_dir.files("file_path=*/part=*/part-*"):
        # Spark percent-encodes characters that are invalid in a path, but not hidden-file prefixes.
        export, part = re.match(r"file_path=(.*)/part=(\d+)/", file, re.DOTALL).groups()
        escaped_name = re.sub(r"\A[_.]", lambda match: f"%{ord(match[0]):02X}", export)
        exports.setdefault(escaped_name, {})[int(part)] = file
    return exports
