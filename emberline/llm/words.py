"""Dictionary-encoded tokens for a chunk of texts, so each distinct token is processed only once."""

from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from emberline.llm.texts import list_array

# A word starts with a letter and includes any subsequent letters and combining marks.
_WORD_SEPARATOR_PATTERN = r"^\PL+|[^\pL\pM]\PL*"

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """A tokenized chunk, where token ``i`` is ``vocabulary[codes[i]]`` in text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    n_texts: int

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        """Tokenize texts on ASCII whitespace."""
        return cls.from_lists(pc.ascii_split_whitespace(texts))

    @classmethod
    def of_letters(cls, texts: pa.Array) -> Self:
        """Tokenize texts into lowercase runs of Unicode letters."""
        tokens = cls.of(texts)
        letter_runs = pc.split_pattern_regex(
            pc.utf8_lower(tokens.vocabulary), _WORD_SEPARATOR_PATTERN
        )
        return tokens.replaced(cls.from_lists(letter_runs))

    @classmethod
    def from_lists(cls, token_lists: pa.ListArray) -> Self:
        """Build from one token list per text, dropping empty strings."""
        tokens = token_lists.flatten()
        is_non_empty = pc.not_equal(pc.binary_length(tokens), 0)
        encoded = tokens.filter(is_non_empty).dictionary_encode()
        rows = pc.list_parent_indices(token_lists).filter(is_non_empty)
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows.to_numpy(),
            len(token_lists),
        )

    def replaced(self, subtokens: Self) -> Self:
        """Expand each token using ``subtokens``, which holds one text per vocabulary entry."""
        codes = list_array(subtokens.counts(), subtokens.codes).take(self.codes)
        rows = self.rows[pc.list_parent_indices(codes)]
        return subtokens._replace(
            codes=codes.flatten().to_numpy(), rows=rows, n_texts=self.n_texts
        )

    def counts(self, selection: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Count the tokens in each text, optionally restricted to ``selection``."""
        return np.bincount(self.rows[selection], minlength=self.n_texts)

    def totals(self, values: pa.Array | np.ndarray) -> np.ndarray:
        """Sum ``values``, given per vocabulary entry, over the tokens of each text."""
        sums = np.bincount(
            self.rows, np.asarray(values)[self.codes], minlength=self.n_texts
        )
        return sums.astype(np.float64)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each token within its text."""
        counts = self.counts()
        return np.arange(len(self.rows)) - (np.cumsum(counts) - counts)[self.rows]

    def distinct(self) -> tuple[Self, np.ndarray]:
        """Deduplicate tokens within each text and return them with their occurrence counts."""
        vocab_size = max(len(self.vocabulary), 1)
        pair_keys, term_counts = np.unique(
            self.rows * vocab_size + self.codes, return_counts=True
        )
        return (
            self._replace(codes=pair_keys % vocab_size, rows=pair_keys // vocab_size),
            term_counts,
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token that is stable across chunks."""
        vocab_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64)[
            self.codes
        ]

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start index of each window of ``width`` tokens that fits within one text."""
        end_rows = self.rows[width - 1 :]
        return np.flatnonzero(self.rows[: len(end_rows)] == end_rows)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash the sliding window of ``width`` values at each index, zero-padding past the end."""
    combined = hashes.copy()
    for offset in range(1, width):
        combined *= _HASH_MULTIPLIER
        combined[:-offset] += hashes[offset:]
    return combined


def index_in(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is absent."""
    return pc.index_in(values, value_set=value_set).fill_null(-1).to_numpy()


def index_in_large_set(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    """Like :func:`index_in`, for a much larger ``value_set``. Neither array may have duplicates.

    The hash table is built from ``values`` only, so it is small and fast to build.
    """
    matches = index_in(value_set, values)
    matched_indices = np.flatnonzero(matches >= 0)
    indices = np.full(len(values), -1)
    indices[matches[matched_indices]] = matched_indices
    return indices
