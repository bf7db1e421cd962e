"""Tests that sequence packing preserves all tokens, respects capacities and needs little padding."""

import math
import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest

from emberline.llm import queries
from emberline.llm.packing import (
    Resources,
    best_fit_decreasing,
    assemble_sequences,
    pack_documents,
)
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm.brute_force import token_bytes
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, make_df

EQUAL_WEIGHTS = Resources(1, 1, 1)


def expected_chunks(rows):
    for row in rows:
        encoded = token_bytes(row["text"])
        for chunk_index, start in enumerate(range(0, len(encoded), 4 * 4096)):
            chunk = encoded[start : start + 4 * 4096]
            yield row["doc_id"], chunk_index, start // 4, len(chunk) // 4, zlib.crc32(
                chunk
            )


def assert_valid_packing(chunks, rows):
    """Validate packed chunks against the source documents and return them grouped by sequence ID."""
    assert_same_rows([chunk[:5] for chunk in chunks], expected_chunks(rows))
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    for sequence in sequences.values():
        *offsets, total = accumulate((chunk.length for chunk in sequence), initial=0)
        assert [chunk.offset for chunk in sequence] == offsets and total <= 4096
    return sequences


@pytest.mark.parametrize("rule", ["residual_norm", "dot_product"])
def test_respects_all_capacity_limits(rule):
    lengths = np.random.default_rng(3).integers(1, 50, 2000)
    sequence_ids, _ = best_fit_decreasing(
        lengths, Resources(100, 4, 3000), EQUAL_WEIGHTS, rule
    )
    peak_usage = [
        np.bincount(sequence_ids, lengths**power).max() for power in (1, 0, 2)
    ]
    assert peak_usage[0] <= 100 and peak_usage[1] == 4 and 2900 < peak_usage[2] <= 3000


def test_rules_select_tightest_fit_or_best_aligned_sequence():
    lengths = np.array([6, 8, 2])
    capacity = Resources(10, 9, 100)
    assert best_fit_decreasing(lengths, capacity, EQUAL_WEIGHTS, "residual_norm")[
        0
    ].tolist() == [1, 0, 0]
    assert best_fit_decreasing(lengths, capacity, EQUAL_WEIGHTS, "dot_product")[
        0
    ].tolist() == [1, 0, 1]


def test_chunk_exceeding_attention_capacity_gets_its_own_sequence():
    sequence_ids, _ = best_fit_decreasing(
        np.array([9, 1, 1]), Resources(10, 9, 50), EQUAL_WEIGHTS, "residual_norm"
    )
    assert sequence_ids.tolist() == [0, 1, 1]


def test_sequence_count_is_within_one_percent_of_lower_bound(
    spark, corpus_dir, corpus_rows
):
    chunks = queries.packed_pieces(spark, corpus_dir).collect()
    min_sequences = math.ceil(sum(chunk.length for chunk in chunks) / 4096)
    assert len(assert_valid_packing(chunks, corpus_rows)) <= 1.01 * min_sequences


def test_edge_case_rows_round_trip_through_sequences(odd_docs, no_docs):
    packed_df = pack_documents(
        odd_docs, queries.load_word_vocabulary(), shard_bytes=200_000
    )
    sequences = assert_valid_packing(
        queries.with_checksum(packed_df).collect(), EDGE_CASE_ROWS
    )
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in sequences.items()
    }
    assert pack_documents(no_docs, queries.load_word_vocabulary()).isEmpty()


def test_splits_only_documents_exceeding_sequence_length(spark):
    docs = make_df(spark, [make_document(n, "a " * n) for n in (4095, 4096)])
    chunks_df = pack_documents(docs, queries.load_word_vocabulary()).select(
        "doc_id", "length"
    )
    assert_same_rows(chunks_df.collect(), [(4095, 4096), (4096, 4096), (4096, 1)])


def test_duplicate_rows_are_sharded_evenly_and_deterministically(spark):
    docs = make_df(spark, [make_document(1, "a b c")] * 400)
    packed_df = pack_documents(docs, queries.load_word_vocabulary(), shard_bytes=30_000)
    assert [row[1] for row in packed_df.groupBy("sequence_id").count().collect()] == [
        100
    ] * 4
    assert_same_table(
        packed_df,
        pack_documents(docs, queries.load_word_vocabulary(), shard_bytes=30_000),
    )
