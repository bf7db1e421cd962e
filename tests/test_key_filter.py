"""Test that the key Bloom filter has no false negatives and drops no rows, even when saturated."""

import math

import pytest

from emberline.operators.key_filter import KeyBloomFilter
from emberline.tuning import BROADCAST_BYTES


@pytest.mark.parametrize(
    "size, most_candidates", [(0, 3000), (1000, 900), (2**20, 310)]
)
def test_splits_rows_without_false_negatives(spark, configure, size, most_candidates):
    configure({BROADCAST_BYTES.key: size})
    bloom_filter = KeyBloomFilter(spark.range(0, 3000, 10), ["id"])
    df = spark.range(3000).selectExpr("int(id) AS id")
    candidate_ids = [row.id for row in bloom_filter.candidates(df).collect()]
    excluded_ids = [row.id for row in bloom_filter.others(df).collect()]
    assert sorted(candidate_ids + excluded_ids) == list(range(3000))
    assert (
        all(row_id % 10 for row_id in excluded_ids)
        and len(candidate_ids) <= most_candidates
    )


def test_duplicate_keys_follow_group_by_semantics(spark):
    keys = [0.0, -0.0, math.nan, -math.nan, None, None, 1.0, 2.0]
    df = spark.createDataFrame(list(enumerate(keys)), "id int, key double")
    duplicate_filter = KeyBloomFilter(df, ["key"], min_rows=2)
    assert sorted(row.id for row in duplicate_filter.candidates(df).collect()) == [
        0,
        1,
        2,
        3,
        4,
        5,
    ]
