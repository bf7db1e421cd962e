"""Persist intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_PARQUET_DICTIONARY_KEY = "parquet.enable.dictionary"

_cleanup_stack: ContextVar[ExitStack | None] = ContextVar("removals", default=None)


def is_single_jvm(spark: SparkSession) -> bool:
    """Return whether the session runs all tasks in a single JVM (local mode)."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared directory (``spark.checkpoint.dir``) and ensure checkpointing is set up.

    Only local mode may fall back to a temporary directory, because the path would refer to a
    different directory on each cluster node.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if folder is None:
        if not is_single_jvm(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="emberline-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a reliable checkpoint to avoid recomputing a reused result."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``rows`` to a Parquet staging table in the shared directory and read it back.

    Unlike a checkpoint, the table supports column pruning and predicate pushdown, and gives the
    planner accurate size statistics. ``compact`` enables zstd compression, which is worthwhile for
    large numeric tables.
    """
    folder = new_folder(rows.sparkSession, "stage")
    # Dictionary-encode only strings; encoding numeric columns is too slow for a short-lived table.
    string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
    options = {_PARQUET_DICTIONARY_KEY: False} | {
        f"{_PARQUET_DICTIONARY_KEY}#{name}": True for name in string_cols
    }
    if compact:
        options["compression"] = "zstd"
    rows.write.options(**options).parquet(folder)
    if exit_stack := _cleanup_stack.get():
        spark = rows.sparkSession
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        fs = hadoop_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        exit_stack.callback(fs.delete, hadoop_path, True)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


@contextmanager
def temporary_stages() -> Iterator[None]:
    """Delete the tables created by :func:`stage` in this context on exit, even after an error.

    Results needed afterwards must be persisted elsewhere. Other threads' tables are not affected.
    """
    with ExitStack() as exit_stack:
        exit_stack.callback(_cleanup_stack.reset, _cleanup_stack.set(exit_stack))
        yield
