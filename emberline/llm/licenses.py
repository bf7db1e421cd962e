"""Detect license notices with an exact set-similarity join between text blocks and templates.

A token is a word bigram, and a block matches a template if it contains enough of the template's
tokens. Tokens are ordered by ascending corpus frequency. Prefix, length and positional filters
then prune the candidate pairs before verification, with no false negatives. See Xiao et al.,
"Efficient similarity joins for near duplicate detection" (2008).
"""

import string
from collections.abc import Mapping
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    collect_list,
    explode,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
)

from emberline.llm.license_texts import PHRASES, TEMPLATES
from emberline.llm.texts import list_array, map_texts, struct_array
from emberline.llm.words import TokenizedTexts, index_in
from emberline.workspace import stage

# Lowercase A-Z and replace every non-alphanumeric ASCII character with a space.
_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NORMALIZATION_TABLE = bytes.maketrans(
    string.ascii_uppercase.encode() + _SEPARATORS,
    string.ascii_lowercase.encode() + b" " * len(_SEPARATORS),
)

_SCAN_SCHEMA = (
    "struct<n_words: bigint, phrases: array<struct<word: bigint, label: string>>,"
    " blocks: array<struct<first_word: bigint, tokens: array<int>>>>"
)


class _Lexicon(NamedTuple):
    """The phrases and tokens to scan for, with each word encoded as its index in ``words``."""

    words: pa.Array
    phrases: list[tuple[list[int], str]]
    tokens: pa.Array
    stride: int


def scan_licenses(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 85,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_words``, ``phrases`` and ``notices``.

    ``phrases`` lists the starting ``word`` offset and ``label`` of each exact phrase match.
    ``notices`` lists the ``first_word``, ``label`` and ``containment`` of every block that contains
    at least ``percent`` of a template. Blocks overlap by more than the longest template so that no
    notice is split, which means a notice may be reported twice. Both arrays are sorted, and empty
    for a text with no words. Duplicate rows and rows with a null id are all scanned and returned.
    """
    lexicon, token_sets = _build_lexicon(templates, phrases)
    scanned = docs.select(
        "doc_id", map_texts(partial(_scan, lexicon), _SCAN_SCHEMA, "text").alias("scan")
    )
    scans = stage(
        scanned.select(monotonically_increasing_id().alias("row"), "doc_id", "scan.*")
    )
    blocks = scans.select("row", inline("blocks"))
    notice = struct("first_word", "label", "containment")
    notices = (
        containment_join(blocks, list(zip(token_sets, templates.values())), percent)
        .groupBy("row")
        .agg(sort_array(collect_list(notice)).alias("notices"))
    )
    return scans.join(notices, "row", "left").select(
        "doc_id", "n_words", "phrases", coalesce("notices", array()).alias("notices")
    )


def containment_join(
    blocks: DataFrame, templates: list[tuple[set[int], str]], percent: int
) -> DataFrame:
    """Join blocks to templates at ``percent`` containment, adding ``label`` and ``containment``.

    A block's ``tokens`` must be distinct, and each must occur in some template. This bounds both
    the counts collected to the driver and the broadcast data by the size of the templates.
    """
    token_counts = dict(
        blocks.select(explode("tokens")).groupBy("col").count().collect()
    )
    template_tokens = set().union(*(tokens for tokens, _ in templates))
    rarest_first = sorted(
        template_tokens, key=lambda token: (token_counts.get(token, 0), token)
    )
    rank = np.zeros(max(template_tokens, default=0) + 1, np.int32)
    rank[rarest_first] = np.arange(len(rarest_first))

    # Prefix filter: a block with none of a template's rarest tokens cannot reach the threshold.
    prefix_rows = []
    for tokens, label in templates:
        ranks, min_overlap = sorted(rank[list(tokens)].tolist()), -(
            -percent * len(tokens) // 100
        )
        prefix = ranks[: len(ranks) - min_overlap + 1]
        prefix_rows += [
            (token, pos, ranks, min_overlap, label) for pos, token in enumerate(prefix)
        ]
    prefixes = blocks.sparkSession.createDataFrame(
        prefix_rows,
        "token int, wanted_at int, wanted array<int>, needed int, label string",
    )

    min_block_size = min((min_overlap for *_, min_overlap, _ in prefix_rows), default=0)
    ranked_tokens = sort_array(transform("tokens", lambda token: lit(rank)[token]))
    return (
        # Length filter: drop blocks with too few tokens to match any template.
        blocks.filter(size("tokens") >= min_block_size)
        .withColumn("held", ranked_tokens)
        .select("*", posexplode("held").alias("held_at", "token"))
        .join(broadcast(prefixes), "token")
        # Positional filter: drop pairs with too few tokens left from the first common token on.
        .filter("size(held) - held_at >= needed")
        # Deduplicate candidates by verifying each pair only at its first common token.
        .filter(
            "NOT arrays_overlap(slice(held, 1, held_at), slice(wanted, 1, wanted_at))"
        )
        .withColumn("shared", expr("size(array_intersect(held, wanted))"))
        .filter("shared >= needed")
        .select(*blocks.columns, "label", expr("shared / size(wanted) AS containment"))
    )


def _build_lexicon(
    templates: Mapping[str, str], phrases: Mapping[str, str]
) -> tuple[_Lexicon, list[set[int]]]:
    """Assign ids to words and tokens, and return the lexicon and each template's token set."""
    word_ids: dict[bytes, int] = {}

    def encode_words(text: str) -> list[int]:
        words = text.encode().translate(_NORMALIZATION_TABLE).split()
        return [word_ids.setdefault(word, len(word_ids)) for word in words]

    template_words = [encode_words(text) for text in templates]
    phrase_words = [(encode_words(text), label) for text, label in phrases.items()]
    if any(len(ids) < 2 for ids in template_words) or not all(
        ids for ids, _ in phrase_words
    ):
        raise ValueError(
            "A template needs at least two words, and a phrase at least one"
        )

    token_ids: dict[int, int] = {}
    token_sets = [
        {
            token_ids.setdefault(a * len(word_ids) + b, len(token_ids))
            for a, b in pairwise(ids)
        }
        for ids in template_words
    ]
    # Add 50% headroom for words that appear in a notice but not in its template.
    stride = max(map(len, template_words), default=2) * 3 // 2
    known_words = pa.array(list(word_ids), pa.string())
    known_tokens = pa.array(list(token_ids), pa.int64())
    return _Lexicon(known_words, phrase_words, known_tokens, stride), token_sets


def _scan(lexicon: _Lexicon, texts: pa.Array) -> pa.Array:
    normalized = [
        text.translate(_NORMALIZATION_TABLE)
        for text in texts.cast(pa.binary()).to_pylist()
    ]
    words = TokenizedTexts.of(pa.array(normalized, pa.binary()).view(pa.string()))
    word_ids = index_in(words.vocabulary, lexicon.words).astype(np.int64)[words.codes]
    return struct_array(
        n_words=words.counts(),
        phrases=_find_phrases(lexicon, words, word_ids),
        blocks=_split_into_blocks(lexicon, words, word_ids),
    )


def _find_phrases(
    lexicon: _Lexicon, words: TokenizedTexts, word_ids: np.ndarray
) -> pa.Array:
    matches = []
    for phrase, label in lexicon.phrases:
        starts = words.window_starts(len(phrase))
        for offset, word_id in enumerate(phrase):
            starts = starts[word_ids[starts + offset] == word_id]
        matches += [(start, label) for start in starts.tolist()]
    matches.sort()
    starts = np.array([start for start, _ in matches], np.int64)
    labels = pa.array([label for _, label in matches], pa.string())
    return list_array(
        words.counts(starts), struct_array(word=words.places()[starts], label=labels)
    )


def _split_into_blocks(
    lexicon: _Lexicon, words: TokenizedTexts, word_ids: np.ndarray
) -> pa.Array:
    """Split texts into blocks two strides long, listing the template tokens that start in each."""
    starts = words.window_starts(2)
    starts = starts[(word_ids[starts] >= 0) & (word_ids[starts + 1] >= 0)]
    bigrams = word_ids[starts] * len(lexicon.words) + word_ids[starts + 1]
    tokens = index_in(pa.array(bigrams), lexicon.tokens)
    hits = np.stack(
        [words.rows[starts], words.places()[starts] // lexicon.stride, tokens], axis=1
    )

    # Blocks overlap: a token belongs to the block starting at its stride and to the previous one.
    hits = np.concatenate([hits, hits - [0, 1, 0]])
    hits = np.unique(hits[(hits >= 0).all(axis=1)], axis=0)
    blocks, sizes = np.unique(hits[:, :2], axis=0, return_counts=True)
    block_structs = struct_array(
        first_word=blocks[:, 1] * lexicon.stride,
        tokens=list_array(sizes, hits[:, 2].astype(np.int32)),
    )
    return list_array(np.bincount(blocks[:, 0], minlength=words.n_texts), block_structs)
