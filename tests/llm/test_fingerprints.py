"""Test prefix-hash results against direct character comparison."""

import random
from os.path import commonprefix

import numpy as np
from pyspark.sql.functions import col, lit

from emberline.llm.fingerprints import (
    PrefixHashes,
    longest_common_extension,
    compare_texts,
    fingerprint_text,
)
from tests.llm.corpus import EDGE_CASE_ROWS


def test_spans_and_extensions_across_blocks():
    rng = random.Random(10)
    patterns = [
        "".join(rng.choices("a\x00\U0010ffff", k=size)) for size in (1, 7, 900, 5000)
    ]
    segments = rng.choices([*patterns, "\U0010ffff" * 9000], k=40)
    text = "".join(segments)
    hashes = PrefixHashes(segments)
    left_offsets, right_offsets = np.array(
        [rng.choices(hashes.starts, k=2) for _ in range(300)]
    ).T

    forward_lengths = hashes.extensions(
        left_offsets, right_offsets, len(text) - np.maximum(left_offsets, right_offsets)
    )
    assert forward_lengths.tolist() == [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(left_offsets, right_offsets)
    ]
    backward_lengths = hashes.extensions(
        left_offsets,
        right_offsets,
        np.minimum(left_offsets, right_offsets),
        backwards=True,
    )
    assert backward_lengths.tolist() == [
        len(commonprefix([text[:a][::-1], text[:b][::-1]]))
        for a, b in zip(left_offsets, right_offsets)
    ]
    assert hashes.spans_equal(
        left_offsets - backward_lengths,
        right_offsets - backward_lengths,
        backward_lengths + forward_lengths,
    ).all()


def test_avoids_thue_morse_hash_collision():
    thue_morse = "".join("ab"[i.bit_count() % 2] for i in range(4096))
    hashes = PrefixHashes(
        [thue_morse[:2048], thue_morse[2048:], "", "\x00", "\x00\x00"]
    )
    assert len(hashes.fingerprints().unique()) == 5


def test_fingerprint_depends_only_on_text(odd_docs, no_docs):
    expected = [
        PrefixHashes([row["text"] or ""]).fingerprints()[0].as_py()
        for row in EDGE_CASE_ROWS
    ]
    assert [row[0] for row in odd_docs.select(fingerprint_text()).collect()] == expected
    assert len(set(expected)) == len({row["text"] or "" for row in EDGE_CASE_ROWS})
    assert no_docs.select(fingerprint_text()).collect() == []


def test_similarity_is_common_prefix_and_suffix_ratio(spark):
    cases = {
        ("🔥bcdef", "🔥bXXef"): (2, 2, 4 / 6),
        ("aaaa", "aa"): (2, 0, 0.5),
        ("same", "same"): (4, 0, 1.0),
        ("abc", None): (0, 0, 0.0),
        (None, ""): (0, 0, 1.0),
    }
    pairs_df = spark.createDataFrame(list(cases), "one string, other string")
    results = [
        row[0] for row in pairs_df.select(compare_texts("one", to="other")).collect()
    ]
    assert [result.to[1:] for result in results] == list(cases.values())
    assert all(
        (result.fingerprint == result.to.fingerprint) == (result.to.likeness == 1)
        for result in results
    )


def test_longest_common_extension_at_arbitrary_offsets(spark):
    cases = {
        (1, 3): 3,
        (0, 0): 6,
        (0, 1): 0,
        (6, 0): 0,
        (99, 0): 0,
        (-1, 0): 0,
        (None, 0): 0,
    }
    offsets_df = spark.createDataFrame(list(cases), "a int, b int").withColumn(
        "text", lit("banana")
    )
    result_df = offsets_df.select(
        longest_common_extension("text", col("a"), "text", col("b"))
    )
    assert [row[0] for row in result_df.collect()] == list(cases.values())
