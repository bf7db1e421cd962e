"""Test exact phrase matching and the containment join against brute-force references."""

import random
import re

import pytest

from emberline.llm import queries
from emberline.llm.license_texts import PHRASES, TEMPLATES
from emberline.llm.licenses import containment_join, scan_licenses
from tests.comparison import assert_same_rows
from tests.llm.brute_force import ascii_lower, sliding_windows
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, make_documents, generate_text


def reference_tokenize(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def reference_find_phrases(text):
    return sorted(
        (start, label)
        for phrase, label in PHRASES.items()
        for phrase_tokens in [tuple(reference_tokenize(phrase))]
        for start, window in enumerate(
            sliding_windows(reference_tokenize(text), len(phrase_tokens))
        )
        if window == phrase_tokens
    )


@pytest.mark.parametrize("percent", [40, 75, 100])
def test_containment_join_returns_each_match_exactly_once(spark, percent):
    rng = random.Random(9)
    templates = [
        (set(rng.sample(range(25), rng.randint(2, 14))), str(n)) for n in range(25)
    ]
    blocks = [(n, rng.sample(range(25), rng.randrange(22))) for n in range(400)]
    result_df = containment_join(
        spark.createDataFrame(blocks, "block int, tokens array<int>"),
        templates,
        percent,
    )
    expected = [
        (block_id, label, overlap / len(template_tokens))
        for block_id, tokens in blocks
        for template_tokens, label in templates
        if 100 * (overlap := len(template_tokens & set(tokens)))
        >= percent * len(template_tokens)
    ]
    assert_same_rows(result_df.drop("tokens").collect(), expected)


def test_detects_reworded_notice_at_any_offset(spark):
    (notice,) = (text for text in TEMPLATES if text.startswith("Permission is hereby"))
    reworded = (
        notice.replace("any person", "any natural person")
        .replace(", ", ",\n * ")
        .upper()
    )
    texts = [
        f"{generate_text(n, n)} {reworded} {generate_text(0, 50)}"
        for n in [*range(100), 50_000]
    ]
    for row in scan_licenses(make_df(spark, make_documents(texts))).collect():
        assert {match.label for match in row.notices} == {"mit"} and not row.phrases
        assert 0.9 < max(match.containment for match in row.notices) < 1


def test_phrase_match_requires_consecutive_tokens_in_one_document(spark):
    texts = ["CC_by-NC cc by nc", "cc by", "nc", "cc by ncé", "cc\xa0by nc"]
    texts.append("under the\nMIT license.")
    results = sorted(scan_licenses(make_df(spark, make_documents(texts))).collect())
    assert [row.phrases for row in results] == [
        reference_find_phrases(text) for text in texts
    ]
    assert [len(row.phrases) for row in results] == [2, 0, 0, 0, 0, 1]


def test_scan_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    expected = [
        (row["doc_id"], len(reference_tokenize(row["text"])), [], [])
        for row in EDGE_CASE_ROWS
    ]
    assert_same_rows(scan_licenses(odd_docs).collect(), expected)
    assert scan_licenses(no_docs).isEmpty()


def test_corpus_license_labels_match_reference(spark, corpus_dir, corpus_rows):
    results = sorted(queries.license_labels(spark, corpus_dir).collect())
    for row, text in zip(results, (doc["text"] for doc in corpus_rows), strict=True):
        phrases = reference_find_phrases(text)
        positions = [start for start, _ in phrases] or [None]
        labels = {label for _, label in phrases}
        assert row[1:5] == (
            len(reference_tokenize(text)),
            len(phrases),
            positions[0],
            positions[-1],
        )
        assert row.base_labels == ",".join(sorted(labels))
        labels |= {"gpl-3"} if "General Public License, version 3" in text else set()
        labels |= {"all-rights-reserved"} if "All rights reserved" in text else set()
        assert labels <= set(row.labels.split(",")) and (row.score > 0) == bool(
            row.labels
        )
        assert not row.labels or re.search("(?i)licen|reserved", text)
