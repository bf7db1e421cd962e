"""Shingling, MinHash signatures, and verification of candidate pairs within a task."""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from emberline.llm.texts import list_array, map_texts, struct_array
from emberline.llm.words import TokenizedTexts, window_hashes

# Each MinHash value keeps 16 bits, so a band fits in one 64-bit integer used as its bucket key.
_ROWS_PER_BAND = 4

_SHINGLES_PER_PASS = 512

# Prune a pair by signature only if it misses the threshold by this many standard deviations.
_SIGNATURE_MARGIN = 6


class MinHashConfig(NamedTuple):
    """Jaccard similarity threshold and LSH parameters for near-duplicate detection.

    With the defaults, the probability that a pair shares no band (a false negative) is about 5e-6
    at exactly 75% similarity and about 5e-8 at 80%.
    """

    percent: int = 75
    shingle_words: int = 5
    bands: int = 32
    seed: int = 0

    def least_equal_minima(self) -> int:
        """Return how many MinHash values must match before two shingle sets are compared."""
        n = self.bands * _ROWS_PER_BAND
        threshold = self.percent / 100
        return math.floor(
            n * threshold
            - _SIGNATURE_MARGIN * math.sqrt(n * threshold * (1 - threshold))
        )

    def is_reached(self, overlap, size_a, size_b):
        """Check whether two sets meet the Jaccard threshold. Accepts numbers or columns."""
        return 100 * overlap >= self.percent * (size_a + size_b - overlap)


def compute_sketch(
    similarity: MinHashConfig, with_shingles: bool, text: Column | str = "text"
) -> Column:
    """Return a struct of a text's ``n_shingles``, shingle set ``digest`` and banded ``signature``.

    Text is split on ASCII whitespace and A-Z are lowercased. A text shorter than one shingle yields
    a single shingle of all its words. If ``with_shingles`` is set, the struct also includes
    ``shingles``, the 64-bit shingle hashes in ascending order.
    """
    fields = "n_shingles: bigint, digest: binary, signature: array<bigint>"
    extra_fields = ", shingles: array<bigint>" if with_shingles else ""
    return map_texts(
        partial(_sketch_batch, similarity, with_shingles),
        f"struct<{fields}{extra_fields}>",
        text,
    )


def verify_candidate_pairs(similarity: MinHashConfig, tile: pa.Table) -> pa.Table:
    """Return edges between ``probing`` and ``probed`` rows that meet the similarity threshold.

    Set sizes and signatures only prune candidates; every match is verified on the full shingle
    sets. Rows already connected, by ``component`` or by a newly found edge, are not compared, so
    the result has fewer edges than the tile has rows.
    """
    tile = tile.sort_by("set_id")
    doc_ids = tile["doc_id"].to_numpy()
    sizes = tile["n_shingles"].to_numpy()
    max_overlap = tile["sharable"].to_numpy()
    is_probed = tile["probed"].to_numpy()
    components = tile["component"].to_numpy().copy()
    minhashes = (
        pc.list_flatten(tile["signature"])
        .to_numpy()
        .view(np.uint16)
        .reshape(len(tile), -1)
    )
    shingle_sets = np.split(
        pc.list_flatten(tile["shingles"]).to_numpy(), np.cumsum(sizes)[:-1]
    )

    edges = []
    for i in np.flatnonzero(tile["probing"]):
        can_match = similarity.is_reached(
            np.minimum(max_overlap, max_overlap[i]), sizes, sizes[i]
        )
        candidates = np.flatnonzero(
            is_probed & (components != components[i]) & can_match
        )
        match_counts = (minhashes[candidates] == minhashes[i]).sum(axis=1)
        for j in candidates[match_counts >= similarity.least_equal_minima()]:
            if components[j] != components[i] and similarity.is_reached(
                _intersection_size(shingle_sets[i], shingle_sets[j]), sizes[i], sizes[j]
            ):
                components[components == components[j]] = components[i]
                edges.append((doc_ids[i], doc_ids[j]))
    a, b = np.array(edges, np.int64).reshape(-1, 2).T
    return pa.table({"a": a, "b": b})


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(right.take(right.searchsorted(left), mode="clip") == left)


def _sketch_batch(
    similarity: MinHashConfig, with_shingles: bool, texts: pa.Array
) -> pa.Array:
    sets = list(_shingle_sets(texts, similarity.shingle_words))
    sizes = np.array([len(shingles) for shingles in sets], np.int64)
    fields = {
        "n_shingles": sizes,
        "digest": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in sets], pa.binary()
        ),
        "signature": list_array(
            np.full(len(sets), similarity.bands), _compute_lsh_bands(sets, similarity)
        ),
    }
    if with_shingles:
        fields["shingles"] = list_array(sizes, np.concatenate(sets))
    return struct_array(**fields)


def _shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    # Zero-pad each text so that short texts fill a shingle and no shingle spans two texts.
    padded = np.zeros(len(words.rows) + width * len(texts), np.uint64)
    padded[np.arange(len(words.rows)) + width * words.rows] = words.hashes()
    hashes = window_hashes(padded, width).view(np.int64)
    start = 0
    for n_words in words.counts().tolist():
        shingles = np.sort(
            hashes[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        yield np.concatenate(
            [shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]]
        )
        start += n_words + width


def _compute_lsh_bands(sets: list[np.ndarray], similarity: MinHashConfig) -> np.ndarray:
    """Compute each set's banded MinHash signature using multiply-add-shift universal hashing."""
    n_hashes = similarity.bands * _ROWS_PER_BAND
    multipliers, increments = np.random.PCG64(similarity.seed).random_raw(
        (2, n_hashes, 1)
    )
    multipliers |= np.uint64(1)
    minhashes = np.full((len(sets), n_hashes), np.iinfo(np.uint64).max)
    for signature, shingles in zip(minhashes, sets):
        for start in range(0, len(shingles), _SHINGLES_PER_PASS):
            hashed = multipliers * shingles[start : start + _SHINGLES_PER_PASS].view(
                np.uint64
            )
            hashed += increments
            np.minimum(signature, hashed.min(axis=1), out=signature)
    # The high bits of a minimum are mostly zero, so keep the middle bits.
    return (minhashes >> np.uint64(20)).astype(np.uint16).view(np.int64).ravel()
