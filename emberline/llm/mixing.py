"""Mix sources to target weights on a low-discrepancy schedule, using built-in Spark functions.

Each source's documents are shuffled, concatenated, repeated as needed to reach its target, and
split into blocks with a fixed word count. For each slot, the next van der Corput point selects a
source by cumulative weight, and that source supplies its next block. Every contiguous range of the
mix is therefore close to the target proportions, which random sampling achieves only in the limit.
"""

import operator
from collections.abc import Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    coalesce,
    col,
    explode,
    expr,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    regexp_count,
    shiftleft,
    shiftright,
    struct,
    try_divide,
    when,
    xxhash64,
)

from emberline.llm.texts import whole_text
from emberline.operators.joins import lookup_join
from emberline.operators.running import SUM, with_running_aggregates
from emberline.workspace import stage

Weights = Sequence[float] | Mapping[str | None, float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Each source is hashed into this many buckets, so sorting and summing are spread across tasks.
_SHUFFLE_BUCKETS = 4096

# Bin size for the range join of points to source intervals. Binning avoids one hot key per source.
_POINTS_PER_CELL = 64


class SourceMix(NamedTuple):
    """The ordered document spans that make up a mix, and per-document statistics.

    ``spans`` has ``slot``, ``offset`` within the slot, ``doc_id``, ``source``, ``epoch``,
    ``first_word`` and ``n_words``. ``documents`` has one row per input row, with ``doc_id``,
    ``source``, ``size``, ``source_size``, ``target`` and ``taken``. Both include ``draw``, a hash
    that identifies duplicate rows.
    """

    spans: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    max_repeats: int = 3,
    block_words: int = 1024,
    seed: int = 0,
) -> SourceMix:
    """Build a mix by allocating the corpus's total word count across sources by weight.

    ``weights`` is either a mapping from source to weight, or a sequence assigned round-robin to the
    sources in code point order. Null is a separate source and sorts last. Each target is capped at
    ``max_repeats`` times the source's size, and the excess is redistributed to the other sources. A
    source's last block is truncated so that its target is met exactly. Duplicate rows and rows with
    a null id are treated like any other. Texts with no words and zero-weight sources are never
    sampled.
    """
    sized_docs = stage(
        docs.select(
            monotonically_increasing_id().alias("row"),
            "doc_id",
            # Wrap the source in a struct to make the join key null-safe.
            struct(col("source").cast("string").alias("source")).alias("key"),
            regexp_count(whole_text(), lit(_WORD_PATTERN)).cast("bigint").alias("size"),
            _shuffle_hash(seed).alias("draw"),
        ).withColumn("stretch", pmod("draw", lit(_SHUFFLE_BUCKETS)))
    )
    source_sizes = sized_docs.groupBy("key").agg(F.sum("size").alias("source_size"))
    sources = stage(
        _with_targets(stage(_with_weights(source_sizes, weights)), max_repeats)
    )
    shuffled_docs = stage(_with_shuffled_offsets(sized_docs, sources))

    n_blocks = f"(quota + {block_words - 1}) DIV {block_words} AS blocks"
    slots = interleave_blocks(sources.selectExpr("key", n_blocks))
    spans = _split_into_blocks(shuffled_docs, max_repeats, block_words).join(
        slots, ["key", "block"]
    )
    sampled_counts = spans.groupBy("row").agg(F.sum("n_words").alias("taken"))
    documents = shuffled_docs.join(sampled_counts, "row", "left").fillna({"taken": 0})
    id_cols = ("doc_id", "key.source", "draw")
    return SourceMix(
        spans.select("slot", "offset", *id_cols, "epoch", "first_word", "n_words"),
        documents.select(*id_cols, "size", "source_size", "target", "taken"),
    )


def resample(
    docs: DataFrame, weights: Weights, max_repeats: int = 3, seed: int = 0
) -> DataFrame:
    """Repeat each row as many times as the mix samples its words, rounded to whole documents.

    Rows with the same id, source and text get the same number of copies.
    """
    copy_counts = (
        mix_sources(docs, weights, max_repeats, seed=seed)
        .documents.groupBy("draw")
        .agg(
            F.round(try_divide(F.sum("taken"), F.sum("size")))
            .cast("int")
            .alias("copies")
        )
        .filter("copies > 0")
    )
    keyed_docs = docs.select(
        struct("*").alias("document"), _shuffle_hash(seed).alias("draw")
    )
    repeated = array_repeat("document", col("copies"))
    return lookup_join(keyed_docs, copy_counts, ["draw"], "inner").select(
        inline(repeated)
    )


def interleave_blocks(sources: DataFrame) -> DataFrame:
    """Interleave the ``blocks`` of each source ``key`` and return ``slot``, ``key`` and ``block``.

    Sources are assigned adjacent integer intervals, with one integer per block. Step ``i`` visits
    the bit reversal of ``i``, and is skipped if that falls outside every interval. Each source
    therefore gets exactly one slot per block, and slots are numbered consecutively from 0.
    """
    intervals = stage(
        with_running_aggregates(
            sources.filter("blocks > 0"), [], ["key"], {"blocks": SUM}
        ).selectExpr("key", "running_blocks - blocks AS low", "running_blocks AS high")
    )
    n_slots = intervals.select(F.max("high")).first()[0] or 0
    bits = max(n_slots - 1, 1).bit_length()
    points = (
        sources.sparkSession.range(2**bits)
        .select(_reverse_bits(col("id"), bits).alias("point"))
        .filter(col("point") < n_slots)
        .withColumn("cell", expr(f"point DIV {_POINTS_PER_CELL}"))
    )
    cells = expr(
        f"sequence(low DIV {_POINTS_PER_CELL}, (high - 1) DIV {_POINTS_PER_CELL})"
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode, so it would broadcast.
    binned_intervals = intervals.withColumn("cell", explode(cells)).hint("merge")
    matched_points = points.join(binned_intervals, "cell").filter(
        "low <= point AND point < high"
    )
    return matched_points.select(
        _count_visited_before(lit(n_slots), bits).alias("slot"),
        "key",
        (
            _count_visited_before(col("high"), bits)
            - _count_visited_before(col("low"), bits)
        ).alias("block"),
    )


def _reverse_bits(number: Column, bits: int) -> Column:
    shifted_bits = (
        shiftleft(shiftright(number, bit) % 2, bits - 1 - bit) for bit in range(bits)
    )
    return reduce(operator.add, shifted_bits)


def _count_visited_before(limit: Column, bits: int) -> Column:
    """Count the integers below ``limit`` that precede ``point`` in bit-reversed order.

    A preceding integer has a 0 at some bit where the point has a 1, and matches it on all lower
    bits. For each such bit these integers form one residue class, whose size is computed by integer
    division, so no sort is needed.
    """
    point, counts = col("point"), []
    for bit in range(bits):
        class_size = shiftright(limit - point % 2**bit + (2 ** (bit + 1) - 1), bit + 1)
        counts.append(shiftright(point, bit) % 2 * class_size)
    return reduce(operator.add, counts)


def _shuffle_hash(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id", "source", "text")


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    source_col = col("key.source")
    if isinstance(weights, Mapping):
        cases = (
            when(source_col.eqNullSafe(source), float(weights[source]))
            for source in weights
        )
        return sources.withColumn("weight", coalesce(*cases, lit(0.0)))
    numbered = with_running_aggregates(
        sources.withColumn("count", lit(1)),
        [],
        [source_col.asc_nulls_last()],
        {"count": SUM},
    )
    weight_index = ((col("running_count") - 1) % len(weights)).cast("int")
    weight_array = lit([float(weight) for weight in weights])
    return numbered.select(*sources.columns, weight_array[weight_index].alias("weight"))


def _with_targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add each source's ``target`` word count, and its rounded value as ``quota``.

    Uses water-filling: sources reach their caps in order of cap-to-weight ratio. For each source,
    assuming that all earlier ones are capped gives a rate of words per unit weight for the rest.
    The correct rate is the maximum of these.
    """
    total_words, total_weight = sources.select(
        F.sum("source_size"), F.sum("weight")
    ).first()
    capped = sources.withColumn("cap", col("source_size") * max_repeats)
    running_totals = with_running_aggregates(
        capped.filter("weight > 0"),
        [],
        [expr("cap / weight"), "key"],
        {"cap": SUM, "weight": SUM},
    )
    remaining_words = lit(total_words) - expr("running_cap - cap")
    remaining_weight = lit(total_weight) - expr("running_weight - weight")
    rate = (
        running_totals.select(
            F.max(try_divide(remaining_words, remaining_weight))
        ).first()[0]
        or 0.0
    )
    target = least(col("cap").cast("double"), col("weight") * rate)
    return capped.select(
        "key",
        "source_size",
        target.alias("target"),
        F.round(target).cast("bigint").alias("quota"),
    )


def _with_shuffled_offsets(sized_docs: DataFrame, sources: DataFrame) -> DataFrame:
    """Add each row's source columns and its ``start`` word offset within the shuffled source."""

    def sum_preceding_words(window: WindowSpec) -> Column:
        return F.sum("size").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("size")

    bucket_offsets = (
        sized_docs.groupBy("key", "stretch")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "before", sum_preceding_words(Window.partitionBy("key").orderBy("stretch"))
        )
        .drop("size")
        .join(sources, "key")
    )
    bucket_window = Window.partitionBy("key", "stretch").orderBy("draw", "row")
    return sized_docs.join(bucket_offsets, ["key", "stretch"]).withColumn(
        "start", col("before") + sum_preceding_words(bucket_window)
    )


def _split_into_blocks(
    shuffled_docs: DataFrame, max_repeats: int, block_words: int
) -> DataFrame:
    """Repeat each source up to its quota, and split its documents at block boundaries."""
    block_range = f"sequence(begin DIV {block_words}, (end - 1) DIV {block_words})"
    return (
        shuffled_docs.withColumn("epoch", explode(lit(list(range(max_repeats)))))
        .withColumn("begin", expr("epoch * source_size + start"))
        .withColumn("end", expr("least(begin + size, quota)"))
        .filter("begin < end")
        .withColumn("block", explode(expr(block_range)))
        .withColumn("first", expr(f"greatest(begin, block * {block_words})"))
        .withColumns(
            {
                "offset": col("first") % block_words,
                "first_word": expr("first - begin"),
                "n_words": expr(f"least(end, (block + 1) * {block_words}) - first"),
            }
        )
    )
