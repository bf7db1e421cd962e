"""Tests that vectorized word splitting and token encoding match per-text reference results."""

import os
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from tokenizers import Tokenizer

from emberline.llm import tokens
from emberline.llm.queries import load_word_vocabulary
from emberline.llm.texts import chunk_slices
from emberline.llm.tokens import Encoder, Vocabulary
from emberline.llm.words import TokenizedTexts
from tests.llm import brute_force
from tests.llm.corpus import EDGE_CASE_TEXTS

TEXT_FRAGMENTS = [
    *"aAzéÉßÿµ×'.,!<|>= \n\t\xa0\x01\x1c07J日",
    "'s",
    "\u0301",
    "\u030c",
    "<|endoftext|>",
]


def make_random_texts(count):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(14))) for _ in range(count)
    ]
    return [text or "" for text in EDGE_CASE_TEXTS] + random_texts


def to_word_lists(tokenized):
    flat_words = tokenized.vocabulary.take(tokenized.codes).to_numpy(
        zero_copy_only=False
    )
    return [
        list(words)
        for words in np.split(flat_words, np.cumsum(tokenized.counts())[:-1])
    ]


def test_chunks_cover_all_rows_and_respect_size_limit():
    sizes = np.array([3, 0, 4, 25, 1, 1, 9, 9, 0])
    chunks = [sizes[row_slice] for row_slice in chunk_slices(sizes, limit=10)]
    assert np.array_equal(np.concatenate(chunks), sizes)
    assert all(chunk[1:].sum() <= 10 for chunk in chunks)
    assert chunk_slices(sizes[:0]) == []


def test_splits_words_on_ascii_whitespace_only():
    texts = make_random_texts(2000)
    assert to_word_lists(TokenizedTexts.of(pa.array(texts)[3:])) == [
        brute_force.words(t) for t in texts[3:]
    ]


def test_letter_tokens_preserve_combining_marks():
    texts = make_random_texts(2000)[len(EDGE_CASE_TEXTS) :]
    expected = [regex.findall(r"\p{L}[\p{L}\p{M}]*", text.lower()) for text in texts]
    assert to_word_lists(TokenizedTexts.of_letters(pa.array(texts))) == expected


def test_per_word_encoding_matches_full_text_encoding():
    texts = make_random_texts(5000)
    encoder = Encoder(load_word_vocabulary())
    for batch in (texts, [f"new{text}" for text in texts if "\x01" not in text], [""]):
        assert encoder.encode(pa.array(batch)) == [
            brute_force.token_bytes(t) for t in batch
        ]


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    texts = make_random_texts(600)[len(EDGE_CASE_TEXTS) :]
    encoder = Encoder(load_word_vocabulary())
    for start in range(0, len(texts), 20):
        batch = texts[start : start + 40]
        assert encoder.encode(pa.array(batch)) == [
            brute_force.token_bytes(t) for t in batch
        ]


def test_whitespace_and_case_sensitive_tokenizer_encodes_full_texts():
    path = Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = make_random_texts(200)
    tokenizer = Tokenizer.from_file(str(path))
    encoded = Encoder(Vocabulary.from_file(path, end_id=50256)).encode(pa.array(texts))
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 50256] for text in texts
    ]
