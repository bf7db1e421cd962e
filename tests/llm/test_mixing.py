"""Test source mixing: per-source targets, balanced interleaving and per-document sampling."""

import re
from collections import Counter, defaultdict
from itertools import cycle

import pytest

from emberline.llm import queries
from emberline.llm.mixing import mix_sources, resample, interleave_blocks
from tests.comparison import assert_same_rows, assert_same_table, get_physical_plan
from tests.llm.brute_force import words
from tests.llm.corpus import EDGE_CASE_ROWS, make_document, make_df, generate_text


def compute_reference_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    capped_targets = {}
    while True:
        uncapped_weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_targets
        }
        remaining_budget = sum(source_sizes.values()) - sum(capped_targets.values())
        allocations = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        newly_capped = {
            source: 3 * source_sizes[source]
            for source in uncapped_weights
            if allocations[source] > 3 * source_sizes[source]
        }
        if not newly_capped:
            return capped_targets | allocations
        capped_targets |= newly_capped


def assert_targets_are_met(result_rows, input_rows):
    source_sizes, sampled_words = Counter(), Counter()
    for row in input_rows:
        source_sizes[row["source"]] += len(words(row["text"]))
    targets = compute_reference_targets(source_sizes)
    assert_same_rows(
        [(row.doc_id, row.size, row.source_size, row.target) for row in result_rows],
        [
            (
                row["doc_id"],
                len(words(row["text"])),
                source_sizes[source],
                float(targets[source]),
            )
            for row in input_rows
            for source in [row["source"]]
        ],
    )
    for row in result_rows:
        assert 0 <= row.taken <= 3 * row.size
        sampled_words[row.source] += row.taken
    assert dict(sampled_words) == pytest.approx(targets, abs=0.5)


def test_corpus_mix_meets_targets(spark, corpus_dir, corpus_rows):
    result_df = queries.words_taken_by_mix(spark, corpus_dir)
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop", get_physical_plan(result_df)
    )
    assert_targets_are_met(result_df.collect(), corpus_rows)


def test_mix_with_edge_cases_and_capped_sources_is_independent_of_partitioning(
    odd_docs,
):
    mix = mix_sources(odd_docs, (5, 2, 1))
    assert_targets_are_met(mix.documents.collect(), EDGE_CASE_ROWS)
    assert_same_table(mix_sources(odd_docs.repartition(3), (5, 2, 1)).spans, mix.spans)


def test_samples_nothing_from_empty_input_or_null_text(spark, no_docs):
    assert resample(no_docs, (5, 2, 1)).isEmpty()
    result_df = mix_sources(
        make_df(spark, [make_document(1, None)]), {"web": 1}
    ).documents
    assert result_df.select("size", "target", "taken").collect() == [(0, 0.0, 0)]


def test_interleaving_follows_van_der_corput_sequence_and_stays_balanced(spark):
    block_counts = {"a": 500, "b": 0, "c": 199, "d": 101}
    block_sources = [
        source for source, count in block_counts.items() for _ in range(count)
    ]
    bit_reversed_indices = [int(f"{step:010b}"[::-1], 2) for step in range(1024)]
    expected, scheduled_counts = [], Counter()
    for slot, source in enumerate(
        block_sources[index] for index in bit_reversed_indices if index < 800
    ):
        expected.append((slot, source, scheduled_counts[source]))
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[key] - (slot + 1) * count / 800) < 4
            for key, count in block_counts.items()
        )
    sources_df = spark.createDataFrame(
        list(block_counts.items()), "key string, blocks bigint"
    )
    assert_same_rows(interleave_blocks(sources_df).collect(), expected)


def test_slots_are_fixed_size_single_source_blocks_without_repeats_per_epoch(spark):
    rows = [
        make_document(n, generate_text(n, 5 + n % 40), source="abb"[n % 3])
        for n in range(90)
    ]
    spans = mix_sources(
        make_df(spark, rows), {"a": 3, "b": 1}, block_words=16
    ).spans.collect()
    offsets_by_slot = defaultdict(list)
    for span in spans:
        offsets_by_slot[span.slot, span.source] += range(
            span.offset, span.offset + span.n_words
        )
    assert sorted(slot for slot, _ in offsets_by_slot) == list(
        range(len(offsets_by_slot))
    )
    assert all(
        sorted(offsets) == list(range(len(offsets)))
        for offsets in offsets_by_slot.values()
    )
    assert sum(len(offsets) != 16 for offsets in offsets_by_slot.values()) <= 2
    sampled_words = [
        (s.doc_id, s.epoch, s.first_word + k) for s in spans for k in range(s.n_words)
    ]
    assert len(sampled_words) == len(set(sampled_words)) and all(
        word_index < 5 + doc_id % 40 for doc_id, _, word_index in sampled_words
    )


def test_resample_upsamples_and_downsamples_whole_rows(spark):
    rows = [
        make_document(n, generate_text(n, 10), source="abbbbbbbcc"[n % 10])
        for n in range(100)
    ]
    row_counts = Counter(resample(make_df(spark, rows), {"a": 1, "b": 3}).collect())
    assert all(row.asDict() in rows for row in row_counts)
    assert Counter(row.source for row in row_counts.elements()) == {"a": 25, "b": 75}
    assert {count for row, count in row_counts.items() if row.source == "a"} == {2, 3}
