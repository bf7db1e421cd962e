"""Column correlations with pairwise deletion of nulls."""

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, expr, get, lit

from emberline.functions.values import ZERO_RANGE_TOLERANCE


def pairwise_correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of each column pair over the rows where both are non-null.

    The result is null if either column is constant on those rows. All coefficients are computed in
    a single scan, and each task shuffles only one row of partial aggregates per pair.
    """
    names = sorted(columns)
    column_pairs = ", ".join(
        f"struct({i}, {j})" for i, j in combinations(range(len(names)), 2)
    )
    explode_pairs_sql = f"inline(array({column_pairs})) AS (i, j)"
    values_sql = f"array({', '.join(f'double({name})' for name in names)}) AS cells"
    both_vary_sql = f"least(max(a) - min(a), max(b) - min(b)) >= {ZERO_RANGE_TOLERANCE}"
    # Spark's built-in corr fails on a constant column in ANSI mode.
    pearson_sql = "try_divide(covar_pop(a, b), stddev_pop(a) * stddev_pop(b))"
    pair_stats = (
        df.selectExpr(values_sql)
        .selectExpr("cells", explode_pairs_sql)
        .selectExpr("i", "j", "cells[i] AS a", "cells[j] AS b")
        .filter("a IS NOT NULL AND b IS NOT NULL")
        .groupBy("i", "j")
        .agg(
            count("*").alias("pairs"),
            expr(f"if({both_vary_sql}, {pearson_sql}, NULL) AS correlation"),
        )
    )
    all_pairs = df.sparkSession.sql(f"SELECT {explode_pairs_sql}")
    return all_pairs.join(pair_stats, ["i", "j"], "left").select(
        get(lit(names), "i").alias("column_a"),
        get(lit(names), "j").alias("column_b"),
        coalesce("pairs", lit(0)).alias("pairs"),
        "correlation",
    )
