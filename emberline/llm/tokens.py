"""Encode texts as token ids using a ``tokenizers`` vocabulary file."""

import string
from collections.abc import Callable, Sequence
from itertools import batched
from pathlib import Path
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from emberline.llm.texts import list_array
from emberline.llm.words import TokenizedTexts, index_in_large_set

# Columns named ``ids`` store token ids as packed bytes of this dtype.
TOKEN_ID_DTYPE = np.dtype("<u4")

_REMEMBERED_WORDS = 1_000_000
_WORDS_PER_CALL = 500
_LATIN_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)

# If both encode identically, the tokenizer ignores case and whitespace and splits off punctuation.
_PROBE = "One,\n\t  Étude?! x"
_PROBE_PARTS = ("one", ",", "étude", "?!", "x")


class Vocabulary(NamedTuple):
    """A serialized tokenizer definition, shipped to executors, and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def from_file(cls, path: str | Path, end_id: int) -> Self:
        """Read a ``tokenizer.json`` file."""
        return cls(Path(path).read_text(encoding="utf-8"), end_id)


class Encoder:
    """Per-task text encoder.

    If the tokenizer encodes words independently and uses an end-of-word suffix, each distinct word
    is encoded once and cached, which is several times faster. Simple words like ``Rain,`` are also
    pre-tokenized here, into ``rain`` and ``,``, and passed directly to the tokenizer's model. All
    other tokenizers fall back to encoding full texts.

    ``compact_type`` is a dtype that fits every token id, using two bytes where possible.
    """

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end = np.array([vocabulary.end_id], TOKEN_ID_DTYPE).tobytes()
        token_to_id = self._tokenizer.get_vocab()
        max_id = max(*token_to_id.values(), vocabulary.end_id)
        self.compact_type = np.dtype("<u2") if max_id < 2**16 else TOKEN_ID_DTYPE

        self._bare = Tokenizer(self._tokenizer.model)
        whitespace_split = pre_tokenizers.WhitespaceSplit()
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [whitespace_split, byte_level]
        )
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None) or ()
        self._ends_a_word = np.zeros(max_id + 1, bool)
        self._ends_a_word[
            [token_to_id[token] for token in token_to_id if token.endswith(suffix)]
        ] = True

        self._stems = _WordCache()
        self._endings = _WordCache()
        self._others = _WordCache()
        probe_ids = self._encode_parts(_PROBE_PARTS).to_pylist()
        self._word_by_word = len(probe_ids) == len(_PROBE_PARTS) and (
            self._encode_whole([_PROBE]).to_pylist() == [b"".join(probe_ids)]
        )

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return each text's token ids followed by ``end_id``, adding no other special tokens."""
        if not self._word_by_word:
            return [
                self._encode_whole([text])[0].as_py() + self._end
                for text in texts.to_pylist()
            ]
        words = TokenizedTexts.of(texts)
        suffixes = pc.utf8_ltrim(words.vocabulary, _LATIN_LETTERS)
        is_simple = pc.equal(pc.ascii_ltrim(suffixes, string.punctuation), "")
        stems = pc.utf8_lower(pc.ascii_rtrim(words.vocabulary, string.punctuation))
        ids_by_word = pc.binary_join_element_wise(
            self._stems.ids_of(pc.if_else(is_simple, stems, ""), self._encode_parts),
            self._endings.ids_of(
                pc.if_else(is_simple, suffixes, ""), self._encode_parts
            ),
            self._others.ids_of(
                pc.if_else(is_simple, "", words.vocabulary), self._encode_whole
            ),
            b"",
        )
        ids_by_text = pc.binary_join(
            list_array(words.counts(), ids_by_word.take(words.codes)), b""
        )
        return [ids + self._end for ids in ids_by_text.to_pylist()]

    def _encode_whole(self, texts: Sequence[str]) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            list(texts), add_special_tokens=False
        )
        return pa.array(
            [np.array(enc.ids, TOKEN_ID_DTYPE).tobytes() for enc in encodings],
            pa.binary(),
        )

    def _encode_parts(self, parts: Sequence[str]) -> pa.Array:
        """Encode stems or punctuation suffixes in one call and split the ids at word boundaries."""
        (encoding,) = self._bare.encode_batch_fast(
            [" ".join(parts)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, TOKEN_ID_DTYPE)
        lengths = np.diff(np.flatnonzero(self._ends_a_word[ids]), prepend=-1)
        id_bytes = (
            pa.array(ids).view(pa.binary(TOKEN_ID_DTYPE.itemsize)).cast(pa.binary())
        )
        return pc.binary_join(list_array(lengths, id_bytes), b"")


class _WordCache:
    """Bounded cache of token ids by word, so that only cache misses are encoded."""

    def __init__(self) -> None:
        self._words = pa.array([""])
        self._ids = pa.array([b""])

    def ids_of(
        self, words: pa.Array, encode: Callable[[Sequence[str]], pa.Array]
    ) -> pa.Array:
        if len(self._words) > _REMEMBERED_WORDS:
            self._words, self._ids = self._words[:1], self._ids[:1]
        dict_encoded = words.dictionary_encode()
        cache_indices = index_in_large_set(dict_encoded.dictionary, self._words)
        misses = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(misses))
        batches = batched(misses.to_numpy(zero_copy_only=False), _WORDS_PER_CALL)
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, *map(encode, batches)])
        return self._ids.take(cache_indices[dict_encoded.indices])
