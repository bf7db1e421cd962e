"""Text and substring fingerprints based on polynomial prefix hashes.

A single pass computes the hash of every prefix. Any span's hash is then derived from two entries,
and the match length at two offsets is found by binary search. Hashes are taken modulo three primes,
so unrelated spans collide about once in 2^93 comparisons; they do not resist adversarial input.
"""

from collections.abc import Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from emberline.llm.texts import map_texts, struct_array, whole_text

_PRIMES = np.array([[2_147_483_647], [2_147_483_629], [2_147_483_587]], np.uint64)
_BASES = (1_103_515_245, 1_664_525_013, 1_812_433_253)

# This many products of a code point and a power can be summed without overflowing 64 bits.
_BLOCK_SIZE = 4096


class PrefixHashes:
    """Prefix hashes of concatenated texts. Offsets count code points in the concatenation."""

    def __init__(self, texts: Sequence[str]) -> None:
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
        n_blocks = len(code_points) // _BLOCK_SIZE + 1

        offset_powers = _modular_powers(1, _BLOCK_SIZE)
        block_powers = _modular_powers(_BLOCK_SIZE, n_blocks)
        self._prefixes = np.zeros((len(_PRIMES), len(code_points) + 1), np.uint32)
        for block, start in enumerate(range(0, len(code_points), _BLOCK_SIZE)):
            values = code_points[start : start + _BLOCK_SIZE] + np.uint64(1)
            sums = np.cumsum(values * offset_powers[:, : len(values)], axis=1) % _PRIMES
            sums = sums * block_powers[:, [block]] + self._prefixes[:, [start]]
            self._prefixes[:, start + 1 : start + 1 + len(values)] = sums % _PRIMES
        self._undo_within_block = _modular_powers(-1, _BLOCK_SIZE)
        self._undo_block = _modular_powers(-_BLOCK_SIZE, n_blocks)

    @classmethod
    def of(cls, *columns: pa.Array) -> Self:
        """Build prefix hashes from Arrow string arrays, concatenated in order."""
        return cls([text for column in columns for text in column.to_pylist()])

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent span hashes, one row per prime and one column per span."""
        shifted = (
            self._prefixes[:, starts + lengths] + _PRIMES - self._prefixes[:, starts]
        )
        block_relative = shifted * self._undo_block[:, starts // _BLOCK_SIZE] % _PRIMES
        return (
            block_relative * self._undo_within_block[:, starts % _BLOCK_SIZE] % _PRIMES
        )

    def spans_equal(
        self, left: np.ndarray, right: np.ndarray, lengths: np.ndarray
    ) -> np.ndarray:
        """Check whether the spans starting at each pair of offsets are equal."""
        return (
            self.span_hashes(left, lengths) == self.span_hashes(right, lengths)
        ).all(axis=0)

    def extensions(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limits: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Return the forward or backward match length at each offset pair, capped at ``limits``."""
        low, high = np.zeros_like(limits), limits
        while (low < high).any():
            mid = (low + high + 1) // 2
            shift = mid if backwards else 0
            is_match = self.spans_equal(left - shift, right - shift, mid)
            low = np.where(is_match, mid, low)
            high = np.where(is_match, high, mid - 1)
        return low

    def fingerprints(self) -> pa.Array:
        """Encode each text's length and hashes as a hexadecimal string."""
        hashes = self.span_hashes(self.starts, self.lengths).T.astype(">u4")
        encoded = [
            f"{n:x}-{row.tobytes().hex()}"
            for n, row in zip(self.lengths.tolist(), hashes)
        ]
        return pa.array(encoded, pa.string())


def fingerprint_text(text: Column | str = "text") -> Column:
    """Fingerprint a whole text. Equal texts get equal fingerprints; null is treated as empty."""
    return map_texts(
        lambda texts: PrefixHashes.of(texts).fingerprints(), "string", text
    )


def compare_texts(text: Column | str, **others: Column | str) -> Column:
    """Return a struct of the text's ``fingerprint`` and one comparison per keyword argument.

    Each comparison holds the other text's ``fingerprint``, the lengths of the longest common
    ``prefix`` and the longest common ``suffix`` of the remainders, and ``likeness``: the fraction
    of the longer text they cover. ``likeness`` is 1 only for equal texts, including empty or null.
    """
    names = list(others)

    def compare_batch(texts: pa.Array, *other_texts: pa.Array) -> pa.Array:
        hashes = PrefixHashes.of(texts, *other_texts)
        n = len(texts)
        starts = hashes.starts.reshape(-1, n)
        lengths = hashes.lengths.reshape(-1, n)
        ends = starts + lengths
        fingerprints = hashes.fingerprints()
        fields = {"fingerprint": fingerprints[:n]}
        for k, name in enumerate(names, start=1):
            min_len, max_len = np.sort(lengths[[0, k]], axis=0)
            prefix = hashes.extensions(starts[0], starts[k], min_len)
            suffix = hashes.extensions(
                ends[0], ends[k], min_len - prefix, backwards=True
            )
            fields[name] = struct_array(
                fingerprint=fingerprints[k * n : (k + 1) * n],
                prefix=prefix,
                suffix=suffix,
                likeness=np.divide(
                    prefix + suffix, max_len, out=np.ones(n), where=max_len > 0
                ),
            )
        return struct_array(**fields)

    comparison_type = (
        "struct<fingerprint: string, prefix: bigint, suffix: bigint, likeness: double>"
    )
    fields_ddl = ", ".join(
        ["fingerprint: string", *(f"{name}: {comparison_type}" for name in names)]
    )
    return map_texts(compare_batch, f"struct<{fields_ddl}>", text, *others.values())


def longest_common_extension(
    text: Column | str, start: Column, other_text: Column | str, other_start: Column
) -> Column:
    """Count the consecutive code points that match in two texts from the given 0-based offsets.

    Two spans are equal if the result is at least their length. Returns 0 if an offset is null or
    out of bounds.
    """

    def compute_extensions(
        left: pa.Array, right: pa.Array, *positions: pa.Array
    ) -> pa.Array:
        hashes = PrefixHashes.of(left, right)
        offsets = np.concatenate(
            [position.fill_null(-1).to_numpy() for position in positions]
        )
        offsets = np.where(
            offsets < 0, hashes.lengths, np.minimum(offsets, hashes.lengths)
        )
        limits = (hashes.lengths - offsets).reshape(2, -1).min(axis=0)
        return pa.array(
            hashes.extensions(*(hashes.starts + offsets).reshape(2, -1), limits)
        )

    positions = [start.cast("bigint"), other_start.cast("bigint")]
    return map_texts(compute_extensions, "bigint", text, other_text, numbers=positions)


def _modular_powers(exponent: int, count: int) -> np.ndarray:
    """Return ``base ** (exponent * i) % prime`` for each base and each ``i`` below ``count``."""
    powers = np.ones((len(_PRIMES), 1), np.uint64)
    while (n_computed := powers.shape[1]) < count:
        factors = [
            [pow(b, exponent * n_computed, p)]
            for b, (p,) in zip(_BASES, _PRIMES.tolist())
        ]
        powers = np.hstack([powers, powers * np.array(factors, np.uint64) % _PRIMES])
    return powers[:, :count]
