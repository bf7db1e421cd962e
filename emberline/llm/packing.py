"""Pack documents into training sequences using best-fit vector bin packing in three dimensions.

Each sequence has a limit on tokens, documents and attention cost, which is the sum of its pieces'
squared lengths. The rules for selecting a sequence follow Panigrahy et al., "Heuristics for vector
bin packing" (2011).
"""

from collections.abc import Iterator
from functools import partial
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, sort_array, struct

from emberline.llm.texts import (
    Batches,
    chunk_slices,
    estimate_num_shards,
    map_chunks,
    whole_text,
)
from emberline.llm.tokens import TOKEN_ID_DTYPE, Encoder, Vocabulary

PackingRule = Literal["residual_norm", "dot_product"]

_PIECES_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, ids binary,"
    " sequence_id bigint, offset bigint"
)


class Resources(NamedTuple):
    """A capacity or weight for each resource dimension of a sequence."""

    tokens: float
    documents: float
    attention: float


DEFAULT_CAPACITY = Resources(tokens=4096, documents=256, attention=4096**2)

# Unused token capacity drives the sequence count; the other two weights mostly break ties.
DEFAULT_WEIGHTS = Resources(tokens=1.0, documents=1e-6, attention=1e-6)


def pack_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: Resources = DEFAULT_CAPACITY,
    weights: Resources = DEFAULT_WEIGHTS,
    rule: PackingRule = "residual_norm",
    shard_bytes: int = 32 * 2**20,
) -> DataFrame:
    """Tokenize documents, split only those longer than a sequence, and pack the pieces.

    Returns ``doc_id``, ``piece``, ``start`` within the document, ``length``, ``ids``,
    ``sequence_id`` and ``offset`` within the sequence; each sequence's pieces are contiguous. An
    empty or null text is encoded as just the end-of-text token. Every row is packed, including
    duplicates and rows with a null id.

    Rows are repartitioned round-robin into shards of about ``shard_bytes`` of text, regardless of
    source or id, and each shard is packed by one task. This leaves about one partially filled
    sequence per shard.
    """
    shards = (
        docs.select(
            col("doc_id").cast("bigint"), whole_text().alias("text")
        ).repartition(estimate_num_shards(docs, shard_bytes))
        # Sort on all columns so that a retried task produces the same sequences.
        .sortWithinPartitions("doc_id", "text")
    )
    return map_chunks(
        shards,
        partial(_pack_shard, vocabulary, capacity, weights, rule),
        _PIECES_SCHEMA,
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with its ``ids`` and its pieces' ``doc_ids`` and ``lengths``."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def best_fit_decreasing(
    lengths: np.ndarray, capacity: Resources, weights: Resources, rule: PackingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Assign each piece a sequence and an offset, in decreasing order of length.

    Among the sequences that fit in every dimension, ``residual_norm`` minimizes the weighted norm
    of the capacity left after placement, and ``dot_product`` maximizes the weighted dot product of
    residual capacity and the piece's demand. Ties go to the earlier piece and sequence. A piece
    that exceeds the attention limit by itself gets its own sequence.
    """
    limits = np.array(capacity, np.float64)[:, None]
    scale = np.array(weights) / np.square(capacity, dtype=np.float64)
    cost_fn = {
        "residual_norm": lambda residual, demand: scale @ np.square(residual - demand),
        "dot_product": lambda residual, demand: -scale @ (residual * demand),
    }[rule]

    residual = np.repeat(limits, len(lengths), axis=1)
    n_open = 0
    sequences, offsets = np.zeros((2, len(lengths)), np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        demand = np.array([[lengths[piece]], [1], [lengths[piece] ** 2]], np.float64)
        feasible = np.flatnonzero((residual[:, :n_open] >= demand).all(axis=0))
        if len(feasible):
            best = feasible[cost_fn(residual[:, feasible], demand).argmin()]
        else:
            best, n_open = n_open, n_open + 1
        sequences[piece], offsets[piece] = best, capacity.tokens - residual[0, best]
        residual[:, best] -= demand[:, 0]
    return sequences, offsets


def _pack_shard(
    vocabulary: Vocabulary,
    capacity: Resources,
    weights: Resources,
    rule: PackingRule,
    chunks: Batches,
) -> Batches:
    pieces = list(_split_into_pieces(chunks, Encoder(vocabulary), int(capacity.tokens)))
    lengths = np.array([len(ids) for _, _, ids in pieces], np.int64)
    sequences, offsets = best_fit_decreasing(lengths, capacity, weights, rule)
    base_sequence_id = TaskContext.get().partitionId() << 32

    sort_order = np.lexsort((offsets, sequences))
    for batch_slice in chunk_slices(lengths[sort_order] * TOKEN_ID_DTYPE.itemsize):
        rows = sort_order[batch_slice]
        doc_ids, piece_indices, token_ids = zip(*(pieces[row] for row in rows))
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, pa.int64()),
                "piece": np.array(piece_indices, np.int32),
                "start": np.array(piece_indices, np.int64) * int(capacity.tokens),
                "length": lengths[rows],
                "ids": pa.array(
                    [ids.astype(TOKEN_ID_DTYPE).tobytes() for ids in token_ids],
                    pa.binary(),
                ),
                "sequence_id": base_sequence_id + sequences[rows],
                "offset": offsets[rows],
            }
        )


def _split_into_pieces(
    chunks: Batches, encoder: Encoder, max_tokens: int
) -> Iterator[tuple[int | None, int, np.ndarray]]:
    """Yield each piece's document id, index and token ids (in the encoder's compact dtype)."""
    for chunk in chunks:
        for doc_id, encoded in zip(
            chunk["doc_id"].to_pylist(), encoder.encode(chunk["text"])
        ):
            ids = np.frombuffer(encoded, TOKEN_ID_DTYPE).astype(encoder.compact_type)
            for piece_index, start in enumerate(range(0, len(ids), max_tokens)):
                yield doc_id, piece_index, ids[start : start + max_tokens]
