"""Test that lookup joins, running aggregates and connected components are independent of partitioning."""

import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, desc, repeat, spark_partition_id, struct

from emberline.operators.components import _make_edge_contractor, connected_components
from emberline.operators.joins import LookupTable, lookup_join
from emberline.operators.running import MAX, SUM, with_running_aggregates
from emberline.tuning import BROADCAST_BYTES, LINKS_PER_CHUNK, ROWS_PER_SALT
from tests.comparison import assert_same_table, get_physical_plan

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": False}


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame where a third of the rows have key 0 and a third have a null key."""
    key_expr = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    return spark.range(0, 6000, numPartitions=24).selectExpr(key_expr, "id")


@pytest.fixture
def names(spark):
    return spark.range(0, 400).selectExpr("id AS key", "concat('name ', id) AS name")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(skewed, names, configure, how):
    configure({BROADCAST_BYTES.key: 0, ROWS_PER_SALT.key: 100})
    assert_same_table(
        lookup_join(skewed, names, ["key"], how), skewed.join(names, "key", how)
    )


def test_salting_spreads_hot_keys_across_partitions(skewed, names, configure):
    configure(
        {
            BROADCAST_BYTES.key: 0,
            ROWS_PER_SALT.key: 100,
            "spark.sql.shuffle.partitions": 16,
        }
    )
    configure(NO_COALESCE_CONF)
    partition_stats = (
        lookup_join(skewed, names, ["key"])
        .groupBy(spark_partition_id())
        .agg(count("*"), F.max("name"))
    )
    assert max(row[1] for row in partition_stats.collect()) < 1000


def test_all_hot_keys_are_salted_at_high_cardinality(spark, names, configure):
    configure(
        {
            BROADCAST_BYTES.key: 0,
            ROWS_PER_SALT.key: 1,
            "spark.sql.shuffle.partitions": 16,
        }
    )
    configure(NO_COALESCE_CONF)
    df = spark.range(0, 8 * 12_000, numPartitions=8).selectExpr("id % 12000 AS key")
    joined = lookup_join(df, names, ["key"]).select("key", "name", spark_partition_id())
    assert min(Counter(row.key for row in set(joined.collect())).values()) > 1


def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    skewed, names, configure
):
    configure({BROADCAST_BYTES.key: 50_000})
    long_names = names.withColumn("name", array(struct(repeat("name", 100))))
    assert "BroadcastHashJoin" in get_physical_plan(lookup_join(skewed, names, ["key"]))
    assert "SortMergeJoin" in get_physical_plan(
        lookup_join(skewed, long_names, ["key"])
    )
    assert LookupTable(names.limit(0), ["key"]).is_empty()


def test_running_aggregates_match_single_window(skewed, configure):
    configure(NO_COALESCE_CONF | {"spark.sql.shuffle.partitions": 13})
    df = skewed.selectExpr(
        "*", "id % 7 AS amount", "if(id % 701 = 5, hash(id), NULL) AS peak"
    )
    window = Window.partitionBy("key").orderBy(desc("id"))
    expected = df.withColumns(
        {
            "running_amount": F.sum("amount").over(window),
            "running_peak": F.max("peak").over(window),
        }
    )
    actual = with_running_aggregates(
        df, ["key"], [desc("id")], {"amount": SUM, "peak": MAX}
    )
    assert_same_table(actual, expected)


def test_connected_components_merge_across_chunks(spark, configure):
    configure(
        {LINKS_PER_CHUNK.key: 200, "spark.sql.execution.arrow.maxRecordsPerBatch": 50}
    )
    rng = random.Random(4)
    chain = [(node, node + 1) for node in range(1500)]
    star = [(-1, node) for node in range(-400, -1)]
    tree = [(node, rng.randrange(5000, node)) for node in range(5001, 5300)]
    cycles = [(2**63 - 1, 2**63 - 1), (7000, 7001), (7001, 7000)]
    edges = spark.createDataFrame(chain + star + tree + cycles, "a bigint, b bigint")

    nodes_by_component = defaultdict(list)
    for node, component in sorted(connected_components(edges).collect()):
        nodes_by_component[component].append(node)
    expected = [
        range(-400, 0),
        range(1501),
        range(5000, 5300),
        [7000, 7001],
        [2**63 - 1],
    ]
    assert sorted(nodes_by_component.values()) == [list(nodes) for nodes in expected]
    assert all(component in nodes for component, nodes in nodes_by_component.items())


def test_connected_components_merge_across_locality_keys(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    chains = spark.range(999).filter("id != 499")
    edges = chains.selectExpr("id AS a", "id + 1 AS b", "id DIV 70 AS region")
    sizes = connected_components(edges, locality="region").groupBy("component").count()
    assert [row["count"] for row in sizes.collect()] == [500, 500]


def test_task_memory_does_not_grow_with_locality_key_count():
    def measure_peak_bytes(num_edges):
        source_ids = (
            np.arange(start, start + 1000) for start in range(0, num_edges, 1000)
        )
        batches = [
            pa.record_batch({"a": a, "b": a + 1, "area": (a + 7) // 2500})
            for a in source_ids
        ]
        tracemalloc.start()
        num_nodes = sum(
            map(
                len,
                _make_edge_contractor(LINKS_PER_CHUNK.default, seed=0)(iter(batches)),
            )
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert num_nodes > num_edges
        return peak

    assert measure_peak_bytes(20_000) * 2 > measure_peak_bytes(200_000)
