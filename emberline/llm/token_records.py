"""Token id storage in length-delimited, checksummed records, with an index for random access.

A folder contains ``records/*.bin`` and the Parquet table ``index``. The little-endian layout is::

    uint64 payload length | uint32 masked CRC-32 of that length | payload | uint32 masked CRC-32

where the payload is ``int64 doc_id | bool has id | uint8 bytes per token | token ids``. Token ids
use two bytes each if the vocabulary allows it, otherwise four.

Each task attempt writes its own file, and only files listed in the index are part of the dataset.
Spark commits the index, so failed or duplicate attempts never expose partial files or duplicate
records.
"""

import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64, zeroifnull

from emberline.llm.texts import (
    Batches,
    chunk_slices,
    estimate_num_shards,
    map_chunks,
    whole_text,
)
from emberline.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary
from emberline.sources.folders import Folder, escape_glob_path
from emberline.workspace import stage

_LENGTH_BYTES = 8
_CHECKSUM_BYTES = 4
_PAYLOAD_HEADER_FORMAT = "<q?B"

# Standard CRC masking constant. Masking keeps checksums reliable for data with embedded checksums.
_MASK_DELTA = 0xA282EAD8

_SHARD_INDEX_SCHEMA = (
    "doc_id bigint, start bigint, n_tokens bigint, shard int, file string, offset bigint,"
    " n_bytes bigint"
)


def write_records(
    docs: DataFrame, vocabulary: Vocabulary, folder: str, shard_bytes: int = 32 * 2**20
) -> None:
    """Write one record per row, in ascending ``doc_id`` order, to a new folder on shared storage.

    Each task writes one file from about ``shard_bytes`` of text. Null or empty text is encoded as
    just the end-of-document id. Null ``doc_id`` values sort first, and duplicates are adjacent.
    """
    target = Folder(docs.sparkSession, folder)
    if target.has("index"):
        raise FileExistsError(f"{target.path} already holds token records")
    n_shards = estimate_num_shards(docs, shard_bytes)
    texts_df = docs.select(col("doc_id").cast("bigint"), whole_text().alias("text"))
    # The source partition id acts as a salt, so identical rows can be spread across shards.
    sort_keys = ("doc_id", xxhash64("text"), "origin")
    shards = (
        texts_df.withColumn("origin", spark_partition_id())
        .repartitionByRange(n_shards, *sort_keys)
        .sortWithinPartitions(*sort_keys)
    )
    write_shard = partial(_write_shard, vocabulary, target.child("records"))
    shard_index = stage(map_chunks(shards, write_shard, _SHARD_INDEX_SCHEMA))
    # This unpartitioned window only processes one row per file.
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    shard_offsets = (
        shard_index.groupBy("shard")
        .agg(F.sum("n_tokens").alias("total"))
        .select(
            "shard", zeroifnull(F.sum("total").over(preceding_shards)).alias("before")
        )
    )
    (
        shard_index.repartition(n_shards, "shard")
        .join(shard_offsets, "shard")
        .selectExpr(
            "doc_id", "before + start AS start", "n_tokens", "file", "offset", "n_bytes"
        )
        .sortWithinPartitions("start")
        .write.parquet(target.child("index"))
    )


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    """Read each record's ``doc_id``, ``start``, ``n_tokens``, ``file``, ``offset`` and ``n_bytes``.

    ``start`` is the global token offset: the number of tokens in all preceding records.
    """
    return spark.read.parquet(f"{escape_glob_path(folder)}/index")


def read_records(
    spark: SparkSession, folder: str, shuffle_seed: int | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start`` and ``ids`` from the record files, failing on any corrupt record.

    If ``shuffle_seed`` is set, records are returned in a reproducible random order. Only the index
    is shuffled; tasks then fetch each record by its offset.
    """
    index = read_index(spark, folder).select("start", "file", "offset", "n_bytes")
    if shuffle_seed is not None:
        shuffle_key = xxhash64("start", lit(shuffle_seed))
        index = index.repartitionByRange(
            len(index.inputFiles()), shuffle_key
        ).sortWithinPartitions(shuffle_key)
    fetch_records = partial(_fetch_records, Folder(spark, folder).child("records"))
    return index.mapInArrow(fetch_records, "doc_id bigint, start bigint, ids binary")


def frame_record(payload: bytes) -> bytes:
    """Frame a payload with its length prefix and the length and payload checksums."""
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def unframe_record(record: bytes) -> bytes:
    """Validate the length and checksums of exactly one record and return its payload."""
    payload = record[_LENGTH_BYTES + _CHECKSUM_BYTES : -_CHECKSUM_BYTES]
    if frame_record(payload) != record:
        raise ValueError(
            "A token record is damaged: its length or a checksum does not match"
        )
    return payload


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    masked = ((checksum >> 15 | checksum << 17) + _MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _serialize(doc_id: int | None, ids: bytes, token_width: int) -> bytes:
    header = struct.pack(
        _PAYLOAD_HEADER_FORMAT, doc_id or 0, doc_id is not None, token_width
    )
    return (
        header + np.frombuffer(ids, TOKEN_ID_DTYPE).astype(f"<u{token_width}").tobytes()
    )


def _deserialize(payload: bytes) -> tuple[int | None, bytes]:
    doc_id, has_id, token_width = struct.unpack_from(_PAYLOAD_HEADER_FORMAT, payload)
    ids = np.frombuffer(
        payload, f"<u{token_width}", offset=struct.calcsize(_PAYLOAD_HEADER_FORMAT)
    )
    return doc_id if has_id else None, ids.astype(TOKEN_ID_DTYPE).tobytes()


def _resolve_filesystem(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style URI to a PyArrow filesystem and path."""
    if path.startswith("file:"):
        return LocalFileSystem(), path.removeprefix("file:")
    return FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))


def _write_shard(vocabulary: Vocabulary, folder: str, chunks: Batches) -> Batches:
    """Write one shard file and yield its index rows, with ``start`` relative to the shard."""
    encoder = Encoder(vocabulary)
    shard_id = TaskContext.get().partitionId()
    token_width = encoder.compact_type.itemsize
    filename = f"{shard_id:08d}-{uuid.uuid4().hex}.bin"
    fs, path = _resolve_filesystem(folder)
    fs.create_dir(path)
    tokens_written = 0
    with fs.open_output_stream(f"{path}/{filename}") as file:
        for chunk in chunks:
            encoded = encoder.encode(chunk["text"])
            records = [
                frame_record(_serialize(doc_id, ids, token_width))
                for doc_id, ids in zip(chunk["doc_id"].to_pylist(), encoded)
            ]
            n_tokens = np.array(
                [len(ids) // TOKEN_ID_DTYPE.itemsize for ids in encoded], np.int64
            )
            n_bytes = np.array([len(record) for record in records], np.int64)
            index = {
                "doc_id": chunk["doc_id"],
                "start": tokens_written + np.cumsum(n_tokens) - n_tokens,
                "n_tokens": n_tokens,
                "shard": np.full(len(records), shard_id, np.int32),
                "file": [filename] * len(records),
                "offset": file.tell() + np.cumsum(n_bytes) - n_bytes,
                "n_bytes": n_bytes,
            }
            file.write(b"".join(records))
            tokens_written += n_tokens.sum()
            yield pa.record_batch(index)


def _fetch_records(folder: str, batches: Batches) -> Batches:
    fs, path = _resolve_filesystem(folder)
    for batch in batches:
        for chunk_slice in chunk_slices(batch["n_bytes"]):
            index = batch[chunk_slice]
            records = _read_ranges(fs, path, index)
            doc_ids, ids = zip(
                *(_deserialize(unframe_record(record)) for record in records)
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": index["start"],
                    "ids": pa.array(ids, pa.binary()),
                }
            )


def _read_ranges(fs: FileSystem, folder: str, index: pa.RecordBatch) -> Iterator[bytes]:
    """Yield the indexed records, coalescing contiguous byte ranges in a file into one read."""
    filenames = np.asarray(index["file"])
    starts = index["offset"].to_numpy()
    ends = starts + index["n_bytes"].to_numpy()
    boundaries = (
        np.flatnonzero((filenames[1:] != filenames[:-1]) | (starts[1:] != ends[:-1]))
        + 1
    )
    for lo, hi in pairwise([0, *boundaries, len(index)]):
        with fs.open_input_file(f"{folder}/{filenames[lo]}") as file:
            buffer = file.read_at(ends[hi - 1] - starts[lo], starts[lo])
        for start, end in zip(starts[lo:hi], ends[lo:hi]):
            yield buffer[start - starts[lo] : end - starts[lo]]
