"""Helpers for applying Arrow functions to text columns in size-bounded chunks."""

import ctypes
import math
import platform
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
)

# A task's intermediate arrays are several times the size of the text chunk it is processing.
CHUNK_BYTES = 2 * 2**20

# Spark closes a batch only after the row that reaches the limit, so stay just under four chunks.
BATCH_BYTES = 8_000_000
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

# Added to each row's text size so that shards of very short texts are also bounded.
_ROW_OVERHEAD_BYTES = 256

Batches = Iterator[pa.RecordBatch]


def whole_text(text: Column | str = "text") -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return make_valid_utf8(coalesce(text, lit("")))


def chunk_slices(sizes: pa.Array | np.ndarray, limit: int = CHUNK_BYTES) -> list[slice]:
    """Split rows into slices whose total size, excluding the first row, is at most ``limit``."""
    boundaries = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // limit)) + 1
    return [
        slice(start, end)
        for start, end in pairwise([0, *boundaries, len(sizes)])
        if start < end
    ]


def map_chunks(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of chunks. ``text`` must be non-null."""

    def iter_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for chunk_slice in chunk_slices(pc.binary_length(batch["text"])):
                yield batch[chunk_slice]
                _release_arrow_memory()

    def apply(batches: Batches) -> Batches:
        yield from func(iter_chunks(batches))
        _trim_worker_memory()

    _limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(apply, schema)


def map_texts(
    func: Callable[..., pa.Array],
    return_type: str,
    *texts: Column | str,
    numbers: Sequence[Column] = (),
) -> Column:
    """Apply ``func`` as a scalar Arrow UDF, passing arrays of ``texts`` followed by ``numbers``."""
    n_texts = len(texts)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            sizes = np.sum(
                [pc.binary_length(column) for column in columns[:n_texts]], axis=0
            )
            for chunk_slice in chunk_slices(sizes):
                yield func(*(column[chunk_slice] for column in columns))
                _release_arrow_memory()
        _trim_worker_memory()

    _limit_arrow_batch_size(SparkSession.active())
    inputs = [*map(whole_text, texts), *numbers]
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    return arrow_udf(apply, return_type).asNondeterministic()(input_struct)


def struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    """Build a struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(list(fields.values()), names=list(fields))


def list_array(lengths: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Split ``values`` into consecutive lists of the given lengths."""
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def estimate_num_shards(docs: DataFrame, shard_bytes: int) -> int:
    """Estimate the number of shards needed for each to hold about ``shard_bytes``."""
    total_bytes = docs.select(
        F.sum(octet_length(whole_text()) + _ROW_OVERHEAD_BYTES)
    ).first()[0]
    return math.ceil((total_bytes or 1) / shard_bytes)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at a few chunks, unless the session already configures a limit.

    Each running task holds several copies of its batch outside the JVM heap.
    """
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES))


def _release_arrow_memory() -> None:
    """Release unused Arrow pool memory that a long-lived worker would otherwise retain."""
    pa.default_memory_pool().release_unused()


def _trim_worker_memory() -> None:
    """After a task, release Arrow memory plus freed numpy and tokenizers memory held by glibc.

    Spark reuses Python workers, so later tasks would otherwise inherit the peak memory footprint.
    """
    _release_arrow_memory()
    if platform.libc_ver()[0] == "glibc":
        ctypes.CDLL(None).malloc_trim(0)
