"""Near-duplicate detection using MinHash LSH, with verification on full shingle sets.

Comparing all pairs in a bucket would be quadratic for a large cluster of duplicates, so buckets are
resolved in two passes that together connect all of their similar members.

1. Each bucket's most central member is its pivot. Buckets with the same pivot form a candidate
   group, whose members are all compared with the pivot. This connects nearly all of a cluster.
2. Members still outside their pivot's connected component are compared with the rest of the
   candidate group, unless too few of their shingles occur in other components to allow a match.

Both passes operate on tiles of bounded size, so no bucket or cluster has to fit in a single task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
)

from emberline.llm.minhash import MinHashConfig, verify_candidate_pairs, compute_sketch
from emberline.llm.stars import star_components
from emberline.operators.joins import LookupTable, lookup_join
from emberline.workspace import stage

# Approximate shingles per block; a tile is two blocks. Each set counts as at least 1024 shingles.
BLOCK_SHINGLES = 2**17
_MIN_SET_COST = 1024


def find_near_duplicates(
    docs: DataFrame,
    similarity: MinHashConfig = MinHashConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` flag.

    Each connected component is identified by its minimum id, and that document is kept. Rows with
    no words or a null id match nothing and are kept. Rows that share an id are treated as one
    document, which matches anything similar to any of its texts; all of these rows are returned.
    """
    texts = docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
    sketches = stage(_with_sketch(texts, similarity, with_shingles=False))
    valid_sketches = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    unique_sketches = stage(
        valid_sketches.groupBy("digest").agg(
            F.min("doc_id").alias("doc_id"),
            any_value("signature").alias("signature"),
            count("*").alias("n_copies"),
        )
    )
    duplicated = unique_sketches.filter("n_copies > 1").selectExpr(
        "digest", "doc_id AS b"
    )
    exact_edges = lookup_join(
        valid_sketches.selectExpr("digest", "doc_id AS a"),
        duplicated,
        ["digest"],
        "inner",
    )
    similarity_edges = _find_similarity_edges(
        texts, unique_sketches, similarity, block_shingles
    )
    components = star_components(exact_edges.select("a", "b").union(similarity_edges))
    return _with_component(sketches, components, "doc_id", "component_id").selectExpr(
        "doc_id", "n_shingles", "component_id", "doc_id <=> component_id AS kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Keep one row per cluster of near-duplicates, preserving all columns.

    If several rows share the kept id, the one whose text sorts first is retained. Rows with a null
    id are always retained.
    """
    duplicate_ids = LookupTable(
        find_near_duplicates(docs, similarity)
        .groupBy("doc_id", "kept")
        .count()
        .filter("doc_id IS NOT NULL AND (count > 1 OR NOT kept)")
        .drop("count"),
        ["doc_id"],
    )
    keyed_docs = docs.select("doc_id", struct("*").alias("document"))
    deduplicated = (
        duplicate_ids.attach_to(keyed_docs, "inner")
        .filter("kept")
        .groupBy("doc_id")
        .agg(min_by("document", struct("document.text")).alias("document"))
    )
    return (
        duplicate_ids.attach_to(keyed_docs, "left_anti")
        .unionByName(deduplicated)
        .select("document.*")
    )


def _find_similarity_edges(
    texts: DataFrame,
    unique_sketches: DataFrame,
    similarity: MinHashConfig,
    block_shingles: int,
) -> DataFrame:
    """Return edges that connect all similar shingle sets sharing an LSH bucket."""
    groups = stage(_build_candidate_groups(unique_sketches))
    candidates = lookup_join(
        texts, groups.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    sets = stage(
        _with_sketch(candidates.distinct(), similarity, with_shingles=True).withColumn(
            "set_id", monotonically_increasing_id()
        )
    )
    members = groups.join(sets.select("doc_id", "set_id", "n_shingles"), "doc_id")

    def compare_members(group_members: DataFrame, member_sets: DataFrame) -> DataFrame:
        tiles = _tiles(stage(group_members), member_sets, block_shingles).groupBy(
            "pivot", "left", "right"
        )
        return tiles.applyInArrow(
            lambda tile: verify_candidate_pairs(similarity, tile), "a long, b long"
        )

    singletons = members.selectExpr(
        "*", "doc_id AS component", "n_shingles AS sharable", "doc_id = pivot AS probes"
    )
    components = star_components(compare_members(singletons, sets))

    unresolved = stage(_filter_unresolved_groups(members, components))
    unresolved_sets = stage(
        sets.join(unresolved.select("set_id", "component").distinct(), "set_id")
    )
    second_pass_edges = compare_members(
        _prune_candidates(unresolved, unresolved_sets, similarity), unresolved_sets
    )
    return components.toDF("a", "b").union(second_pass_edges)


def _build_candidate_groups(unique_sketches: DataFrame) -> DataFrame:
    """Pair each ``doc_id`` with the ``pivot`` of every bucket it shares with other documents.

    The pivot is the member with the most collisions across all its buckets, so it lies near the
    center of its cluster and most of the cluster's buckets select the same pivot.
    """
    bands = unique_sketches.select("doc_id", explode("signature").alias("bucket"))
    shared_buckets = stage(bands.groupBy("bucket").count().filter("count > 1"))
    n_collisions = F.sum(col("count") - 1).over(Window.partitionBy("doc_id"))
    members = stage(
        bands.join(shared_buckets, "bucket")
        .withColumn("company", n_collisions)
        .drop("count")
    )
    pivot = max_by("doc_id", struct("company", "doc_id"))
    pivots = stage(members.groupBy("bucket").agg(pivot.alias("pivot")))
    return members.join(pivots, "bucket").select("pivot", "doc_id").distinct()


def _filter_unresolved_groups(members: DataFrame, components: DataFrame) -> DataFrame:
    """Keep candidate groups that span multiple components, excluding the already compared pivots.

    Adds each member's ``component``, the pivot's component as ``home``, and the group's minimum set
    size as ``smallest``.
    """
    non_pivots = members.filter("doc_id != pivot")
    labelled = stage(_with_component(non_pivots, components, "doc_id", "component"))
    unresolved_groups = (
        labelled.groupBy("pivot")
        .agg(
            F.min("n_shingles").alias("smallest"),
            (F.min("component") != F.max("component")).alias("is_divided"),
        )
        .filter("is_divided")
    )
    return labelled.join(
        stage(_with_component(unresolved_groups, components, "pivot", "home")), "pivot"
    )


def _prune_candidates(
    members: DataFrame, sets: DataFrame, similarity: MinHashConfig
) -> DataFrame:
    """Keep members with enough ``sharable`` shingles (those also in another component) to match.

    This runs in linear time and prunes large groups of documents that only share a common passage.
    """
    shingles = sets.select("set_id", "component", explode("shingles").alias("shingle"))
    shared_shingles = stage(
        shingles.groupBy("shingle")
        .agg((F.min("component") != F.max("component")).alias("crosses"))
        .filter("crosses")
    )
    shared_counts = (
        shingles.join(shared_shingles, "shingle", "left_semi").groupBy("set_id").count()
    )
    max_overlap = col("sharable")
    size = col("n_shingles")
    # Upper bound on similarity: assume the smallest possible match with all the sharable shingles.
    return (
        members.join(shared_counts.toDF("set_id", "sharable"), "set_id")
        .filter(
            similarity.is_reached(max_overlap, size, greatest(max_overlap, "smallest"))
        )
        .selectExpr(
            "* EXCEPT (smallest, is_divided, home)", "component != home AS probes"
        )
    )


def _tiles(members: DataFrame, sets: DataFrame, block_shingles: int) -> DataFrame:
    """Replicate sets into tiles so that each probing member is paired with its whole group.

    Members with ``probes`` set are hashed into a candidate group's first blocks, and the others
    into the remaining blocks. There is one tile for each pair of blocks ``left <= right`` in which
    the left block holds probing members.
    """
    set_cost = least(greatest("n_shingles", lit(_MIN_SET_COST)), lit(block_shingles))

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, set_cost).otherwise(0)) / block_shingles)

    block_counts = stage(
        members.groupBy("pivot")
        .agg(
            count_blocks(col("probes")).alias("n_first"),
            count_blocks(~col("probes")).alias("n_rest"),
            count("*").alias("n_members"),
        )
        .filter("n_first > 0 AND n_members > 1")
    )
    block_expr = (
        "if(probes, pmod(hash(doc_id), n_first), n_first + pmod(hash(doc_id), n_rest))"
    )
    partners_expr = "sequence(0, n_first + if(probes, n_rest, 0) - 1)"
    return (
        members.join(block_counts, "pivot")
        .join(sets.select("set_id", "signature", "shingles"), "set_id")
        .selectExpr(
            "*", f"{block_expr} AS block", f"explode({partners_expr}) AS partner"
        )
        .selectExpr(
            "* EXCEPT (n_first, n_rest, n_members, block, partner, probes)",
            "least(block, partner) AS left",
            "greatest(block, partner) AS right",
            "block <= partner AS probing",
            "block >= partner AS probed",
        )
    )


def _with_sketch(
    texts: DataFrame, similarity: MinHashConfig, with_shingles: bool
) -> DataFrame:
    sketch = compute_sketch(similarity, with_shingles)
    return texts.select("doc_id", sketch.alias("sketch")).select("doc_id", "sketch.*")


def _with_component(
    rows: DataFrame, components: DataFrame, node: str, name: str
) -> DataFrame:
    labelled = rows.join(components.toDF(node, name), node, "left")
    return labelled.withColumn(name, coalesce(name, node))
