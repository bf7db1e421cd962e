"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

import random

import duckdb

from emberline.llm import near_duplicates, queries, queries_sql
from emberline.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from emberline.llm.stars import star_components
from emberline.tuning import BROADCAST_BYTES
from tests.comparison import assert_same_rows, assert_same_table
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    EDGE_CASE_TEXTS,
    make_document,
    make_df,
    make_documents,
    generate_text,
    with_conflicting_columns,
)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(3)}"
    return " ".join(words)


def test_corpus_groups_match_reference_sql(spark, corpus_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{corpus_dir}/documents.parquet").create_view("documents")
        expected = conn.sql(queries_sql.NEAR_DUPLICATE_GROUPS).to_arrow_table()
    assert_same_table(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_skewed_buckets_near_threshold_match_brute_force(spark, configure):
    configure({BROADCAST_BYTES.key: 0})
    rng = random.Random(7)
    dense_cluster = [
        apply_random_edits(generate_text(1, 80), rng.randint(2, 5), rng)
        for _ in range(200)
    ]
    outlying_pairs = [apply_random_edits(text, 2, rng) for text in dense_cluster[:80]]
    chain = [
        " ".join(generate_text(2, 400).split()[start : start + 60])
        for start in range(0, 300, 7)
    ]
    shared_passage = [
        f"{generate_text(3, 60)} {generate_text(100 + n, rng.randint(5, 40))}"
        for n in range(80)
    ]
    # Sets of 12 and 16 shingles have a similarity of exactly 75%; sets of 11 and 15 fall just below.
    borderline = [
        generate_text(4, 16),
        generate_text(4, 20),
        generate_text(5, 15),
        generate_text(5, 19),
    ]
    short_texts = [
        "Rain in May",
        "rain  in\nMAY",
        "rain in",
        "É",
        "é",
        *EDGE_CASE_TEXTS[:-1] * 2,
    ]
    texts = (
        dense_cluster
        + outlying_pairs
        + chain
        + shared_passage
        + borderline
        + short_texts
    )
    texts_by_id = dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts))

    docs = make_df(spark, [make_document(*pair) for pair in texts_by_id.items()])
    groups_df = find_near_duplicates(docs, block_shingles=16_000)
    assert_same_rows(
        groups_df.collect(), brute_force.find_near_duplicate_groups(texts_by_id)
    )


def test_skips_comparing_groups_that_only_share_a_passage(spark, monkeypatch):
    member_counts = []
    original_tiles = near_duplicates._tiles

    def spy_tiles(members, *args):
        member_counts.append(members.count())
        return original_tiles(members, *args)

    monkeypatch.setattr(near_duplicates, "_tiles", spy_tiles)
    texts = [
        f"{generate_text(3, 70)} {generate_text(100 + n // 2, 40)} {n}"
        for n in range(400)
    ]
    groups_df = find_near_duplicates(make_df(spark, make_documents(texts))).select(
        "doc_id", "component_id"
    )
    assert_same_rows(groups_df.collect(), [(n, n - n % 2) for n in range(400)])
    assert member_counts[0] >= 400 and member_counts[1] == 0


def test_deduplication_keeps_one_row_per_group(spark):
    duplicates = [
        make_document(500, EDGE_CASE_TEXTS[-1] + " more"),
        make_document(501, generate_text(101, 40).upper()),
    ]
    versions = [
        make_document(600, generate_text(6, 30)),
        make_document(600, "z"),
        make_document(601, "Z"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS + duplicates + versions)
    )
    distinct_rows = list({repr(row): row for row in EDGE_CASE_ROWS}.values())
    expected = with_conflicting_columns(make_df(spark, distinct_rows + versions[:1]))
    assert_same_table(drop_near_duplicates(docs), expected)


def test_empty_input_has_no_groups(no_docs):
    assert find_near_duplicates(no_docs).isEmpty()


def test_star_components_handles_paths_hubs_and_random_graphs(spark):
    rng = random.Random(8)
    path = rng.sample(range(200), 200)
    random_edges = [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(250)
    ]
    hub_edges = [(999, node) for node in range(500, 800)]
    edges = [*zip(path, path[1:]), *hub_edges, *random_edges * 2, (-1, -1)]
    component_by_node = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    components_df = star_components(
        spark.createDataFrame([*edges, (1, None)], "a bigint, b bigint")
    )
    assert_same_rows(
        components_df.collect(),
        [pair for pair in component_by_node.items() if pair[0] != pair[1]],
    )
