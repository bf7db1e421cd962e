"""Skew-tolerant joins between a large DataFrame and a lookup table with few rows per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    spark_partition_id,
    struct,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from emberline.operators.key_filter import KeyBloomFilter
from emberline.tuning import BROADCAST_BYTES, ROWS_PER_SALT
from emberline.workspace import materialize


class LookupTable:
    """A materialized table with few rows per key, whose estimated size selects the join strategy.

    A small table is broadcast, which avoids shuffling the other side. Otherwise both sides are
    shuffled, and each hot key is salted in proportion to its row count.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]) -> None:
        self.table = materialize(table)
        self.keys = list(keys)
        row_bytes_sql = " + ".join(
            _size_in_bytes_sql(field.name, field.dataType) for field in table.schema
        )
        self.bytes: int = self.table.selectExpr(f"sum({row_bytes_sql})").first()[0] or 0

    def is_empty(self) -> bool:
        """Return whether the table has no rows."""
        return self.bytes == 0

    def is_broadcast(self) -> bool:
        """Return whether the table is small enough to broadcast."""
        return self.bytes <= BROADCAST_BYTES.value(self.table.sparkSession)

    def attach_to(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the table; ``how`` is inner, left, left_semi or left_anti.

        Unless the table is broadcast, ``df`` is scanned an extra time to count rows per join key.
        """
        if self.is_broadcast():
            return df.join(broadcast(self.table), self.keys, how)
        return self._salted_join(df, how)

    def _salted_join(self, df: DataFrame, how: str) -> DataFrame:
        num_salts = ceil(count("*") / ROWS_PER_SALT.value(df.sparkSession))
        hot_key_lookup = LookupTable(
            df.groupBy(*self.keys)
            .agg(num_salts.alias("salts"))
            .filter("salts > 1")
            .select(struct(*self.keys).alias("common_key"), "salts"),
            ["common_key"],
        )
        # With too many hot keys to broadcast, use a shuffle join; Spark splits its skewed partitions.
        hot_keys = (
            broadcast(hot_key_lookup.table)
            if hot_key_lookup.is_broadcast()
            else hot_key_lookup.table
        )
        # Null keys never match but would land in one task; comparing structs salts them too.
        is_hot_key = struct(*self.keys) == col("common_key")
        # Salting by input partition id also spreads duplicate rows and is stable across task retries.
        salted_df = (
            df.withColumn("salt", spark_partition_id())
            .join(hot_keys, is_hot_key, "left")
            .withColumn("salt", F.expr("salt % coalesce(salts, 1)"))
        )
        replicated_table = self.table.join(hot_keys, is_hot_key, "left").withColumn(
            "salt", F.expr("explode(sequence(0, coalesce(salts, 1) - 1))")
        )
        return (
            salted_df.drop("common_key", "salts")
            .join(
                replicated_table.drop("common_key", "salts").hint("merge"),
                [*self.keys, "salt"],
                how,
            )
            .drop("salt")
        )


def lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a single-use lookup table; see :class:`LookupTable`."""
    return LookupTable(table, keys).attach_to(df, how)


def selective_lookup_join(
    df: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Run an inner join where few rows match, applying a Bloom filter to ``df`` before a shuffle."""
    lookup = LookupTable(table, keys)
    if not lookup.is_broadcast():
        df = KeyBloomFilter(lookup.table, keys).candidates(df)
    return lookup.attach_to(df, "inner")


def _size_in_bytes_sql(expr: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates a value's size in a row, in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _size_in_bytes_sql(f"{expr}.{field.name}", field.dataType)
            for field in data_type
        )
    if isinstance(data_type, ArrayType):
        element_size = _size_in_bytes_sql("element", data_type.elementType)
        return f"coalesce(aggregate({expr}, 16L, (total, element) -> total + {element_size}), 8)"
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    return "8L"
