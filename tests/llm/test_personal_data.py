"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from emberline.llm import queries
from emberline.llm.personal_data import RECOGNIZERS, find_pii_spans, mask_pii
from tests.comparison import assert_same_table, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, SCHEMA, make_df, make_documents

CARD = "4111111111111111"


def extract_digits(value):
    return [int(character) for character in value if character.isdigit()]


def is_card(value):
    luhn_sum = sum(
        sum(divmod(d * (1 + i % 2), 10))
        for i, d in enumerate(extract_digits(value)[::-1])
    )
    return 14 <= len(extract_digits(value)) <= 19 and luhn_sum % 10 == 0


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def find_reference_spans(text):
    matches = [
        (match.start(), rank, f"{pii_type}:{match.start()}:{match.end()}")
        for rank, (pii_type, (pattern, is_valid)) in enumerate(REFERENCE_RULES.items())
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return [span for _, _, span in sorted(matches)]


def mask_texts(spark, texts):
    return [
        row.text for row in mask_pii(make_df(spark, make_documents(texts))).collect()
    ]


def test_primary_spans_match_reference_regexes(spark, tmp_path, corpus_rows):
    rng = random.Random(2)
    fragments = [
        CARD,
        "4111 1111 1111 1111",
        "+1 (555) 555-0100",
        "10.0.0.1",
        "a@b.example",
        "256",
    ]
    fragments += [*"@..+-_ ()07🔥é\n", "x.y", "000000000000255", "99999999999"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(3000)]
    texts += EDGE_CASE_TEXTS[:-2] + [row["text"] for row in corpus_rows]
    pq.write_table(
        pa.Table.from_pylist(make_documents(texts), SCHEMA),
        tmp_path / "documents.parquet",
    )

    spans_df = queries.personal_data_spans(spark, str(tmp_path))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(spans_df))
    for text, row in zip(texts, sorted(spans_df.collect()), strict=True):
        expected = find_reference_spans(text)
        assert [
            s for s in row.spans.split(",") if s.split(":")[0] in REFERENCE_RULES
        ] == expected, text
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(s.startswith(pii_type) for s in expected)
            for pii_type in REFERENCE_RULES
        ]


def test_masking_depends_on_checksums_and_context(spark):
    key = "0a1b2c3d" * 5
    cases = {
        f"pay {CARD}.": "pay <CARD>.",
        "pay 4111111111111112.": None,
        "to GB82 WEST 1234 5698 7654 32 or GB82WEST12345698765432": "to <IBAN> or <IBAN>",
        "to GB83WEST12345698765432": None,
        "SSN: 123-45-6789": "SSN: <SSN>",
        "part 123-45-6789": None,
        "SSN: 000-45-6789": None,
        f'token = "{key}"': 'token = "<SECRET>"',
        f"commit {key}": None,
        "ring 555-555-0100": "ring <NANP>",
        "invoice 555-555-0100": None,
        "version 10.0.0.1": "version <IP>",
        f"+1 (555) 555-0100 {CARD}": "<NANP> <PAN>",
        f"\ufeff🔥 {CARD}@a.example\ufeff, é 10.0.0.1": "\ufeff🔥 <EMAIL>\ufeff, é <IP>",
    }
    assert mask_texts(spark, cases) == [
        masked or original for original, masked in cases.items()
    ]


def test_unrelated_negative_context_word_does_not_suppress_masking(spark):
    key = "0a1b2c3d" * 5
    cases = {
        f'someone@example.com token = "{key}"': '<EMAIL> token = "<SECRET>"',
        f'For example, api_key: "{key}"': 'For example, api_key: "<SECRET>"',
        "order@shop.example or 555-555-0100": "<EMAIL> or <NANP>",
        "555-555-0100, see example.org": "<NANP>, see example.org",
        f"the key change is commit {key}": None,
    }
    assert mask_texts(spark, cases) == [
        masked or original for original, masked in cases.items()
    ]


def test_masks_ipv6_and_private_keys_but_not_times_or_code(spark):
    cases = {
        "from 2001:db8:0:0:0:ff00:42:8329.": "from <IPV6>.",
        "[2001:db8::1]:443 or 2001:db8:1::/48": "[<IPV6>]:443 or <IPV6>/48",
        "at 12:30:45, a::b::c, abc::def, items[1::2], 1:2:3:4:5:6:7:8:9": None,
        "-----BEGIN RSA PRIVATE KEY-----\nmadeUp\n-----END RSA PRIVATE KEY-----": "<PRIVATE_KEY>",
        "-----BEGIN PRIVATE KEY-----\nmadeUp\n-----END PRIVATE KEY-----": "<PRIVATE_KEY>",
        "-----BEGIN PUBLIC KEY-----\nmadeUp\n-----END PUBLIC KEY-----": None,
    }
    assert mask_texts(spark, cases) == [
        masked or original for original, masked in cases.items()
    ]


def test_context_words_adjust_confidence_score(spark):
    docs = make_df(
        spark,
        make_documents(["server 10.0.0.1", "10.0.0.1", "10.0.0.1 is the Version"]),
    )
    scores = [row[0][0].score for row in docs.select(find_pii_spans()).collect()]
    assert scores == pytest.approx([1.0, 0.7, 0.55])


def test_masking_evaluates_each_recognizer_once(spark, corpus_dir, configure):
    configure({"spark.sql.debug.maxToStringFields": 1000})
    plan = get_physical_plan(mask_pii(queries.documents(spark, corpus_dir)))
    assert plan.count("regexp_extract_all") == len(RECOGNIZERS)


def test_handles_long_character_runs_and_many_spans(spark):
    long_runs = [
        "7" * 200_000,
        "1 " * 100_000,
        "a" * 200_000 + "@",
        "+1" + " " * 200_000,
    ]
    texts = [*long_runs, "a@b" + ".c" * 100_000, "é a@b.example " * 20_000]
    assert mask_texts(spark, texts) == [*long_runs, "<EMAIL>", "é <EMAIL> " * 20_000]


def test_rows_without_pii_are_unchanged(spark, odd_docs, no_docs):
    wrong_length_df = odd_docs.withColumn("n_chars", odd_docs["n_chars"] + 1)
    assert_same_table(mask_pii(wrong_length_df), wrong_length_df)
    assert mask_pii(no_docs).isEmpty()
    assert (
        mask_pii(make_df(spark, make_documents(["a@b.example"]))).first().n_chars == 7
    )
