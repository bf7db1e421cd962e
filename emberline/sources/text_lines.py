"""Read the lines of text files verbatim, along with each line's position in its file."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from emberline.sources.folders import Folder, escape_glob_path

# Numbers of leading bytes to search for a header, tried in order until one is found.
_HEADER_READ_SIZES = (2**12, 2**16, 2**20, 2**24)

# The lower 33 bits of monotonically_increasing_id() hold the row index within a partition.
_PARTITION_ROW_INDEX_EXPR = f"monotonically_increasing_id() % {2**33}"


class Header(NamedTuple):
    """A file's first non-blank line, its zero-based line number, and the file's line separator."""

    text: str | None
    line: int
    line_end: str


def read_header(folder: Folder, name: str) -> Header:
    """Read a file's header from its first few bytes; ``text`` is None if all lines are blank.

    The line separator is LF. CR is used only if the file contains no LF.
    """
    for size in _HEADER_READ_SIZES:
        head = folder.read_start(name, size)
        reached_eof = len(head) < size
        is_last_attempt = size == _HEADER_READ_SIZES[-1]
        text = head.decode("utf-8-sig", errors="replace")
        line_sep = (
            "\r"
            if "\n" not in text and "\r" in text and (reached_eof or is_last_attempt)
            else "\n"
        )
        lines = text.split(line_sep)
        for line_number, line in enumerate(lines if reached_eof else lines[:-1]):
            if re.search(r"[^\x00-\x20]", line):
                return Header(
                    line.removeprefix("\ufeff").removesuffix("\r"),
                    line_number,
                    line_sep,
                )
        if reached_eof:
            return Header(None, 0, line_sep)
    raise ValueError(
        f"{folder.child(name)} has no header within its first {size} bytes"
    )


def read_lines(spark: SparkSession, paths: Sequence[str], line_sep: str) -> DataFrame:
    """Read files in parallel splits, as ``uri``, ``split_start``, ``line`` and ``line_text``.

    ``line`` is the zero-based index within a split. The CR of a CRLF line ending is stripped;
    nothing else is modified or dropped.
    """
    # Spark packs small files into one partition, which would break per-file line numbering. Packing
    # follows the config of the session that reads the files, so disable it in a cloned session.
    reader_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    split_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    reader_session.conf.set("spark.sql.files.openCostInBytes", split_bytes)
    reader_session.conf.unset("spark.sql.files.maxPartitionNum")
    lines_df = reader_session.read.text(
        [escape_glob_path(path) for path in paths], lineSep=line_sep
    ).selectExpr(
        "_metadata.file_path AS uri",
        "_metadata.file_block_start AS split_start",
        f"{_PARTITION_ROW_INDEX_EXPR} AS line",
        r"if(endswith(value, '\r'), left(value, length(value) - 1), value) AS line_text",
    )
    # A union inherits its left side's session, so this rebinds the result to the caller's session.
    null_exprs = (f"CAST(NULL AS {dtype}) AS {name}" for name, dtype in lines_df.dtypes)
    return spark.range(0).selectExpr(*null_exprs).limit(0).union(lines_df)
