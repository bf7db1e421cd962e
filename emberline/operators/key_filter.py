"""Bloom filter for pre-filtering rows against a large key set without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, xxhash64

from emberline.tuning import BROADCAST_BYTES

# Broadcast size of one filter word, including its index and hash table overhead.
_BYTES_PER_WORD = 32

# The low 12 bits of the key hash select two bits within a word; the remaining bits select the word.
_KEY_BITMASK_SQL = "(shiftleft(1L, int(key_hash & 63)) | shiftleft(1L, int(shiftright(key_hash, 6) & 63)))"


class KeyBloomFilter:
    """A Bloom filter of the keys that occur in at least ``min_rows`` rows of a DataFrame.

    The filter is small enough to broadcast regardless of key cardinality. It splits rows into
    candidates for an exact join or aggregation, and non-candidates, which can skip that shuffle.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], min_rows: int = 1) -> None:
        self._types = {name: df.schema[name].dataType for name in keys}
        num_words = max(1, BROADCAST_BYTES.value(df.sparkSession) // _BYTES_PER_WORD)
        self._word = f"pmod(shiftright(key_hash, 12), {num_words})"
        hashes = df.select(self._hash())
        if min_rows > 1:
            hashes = hashes.groupBy("key_hash").count().filter(f"count >= {min_rows}")
        self._words = hashes.groupBy(expr(f"{self._word} AS filter_word")).agg(
            expr(f"bit_or({_KEY_BITMASK_SQL}) AS filter_bits")
        )

    def candidates(self, df: DataFrame) -> DataFrame:
        """Return all rows whose key is in the key set, plus any false positives."""
        return self._keep(df, "=")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the complement of :meth:`candidates`; none of these keys is in the key set."""
        return self._keep(df, "!=")

    def _keep(self, df: DataFrame, comparison_op: str) -> DataFrame:
        # Both subsets use the same outer join, so a plan that needs both builds the filter once.
        return (
            df.select("*", self._hash())
            .join(broadcast(self._words), expr(f"{self._word} = filter_word"), "left")
            .filter(
                f"(coalesce(filter_bits, 0) & {_KEY_BITMASK_SQL}) {comparison_op} {_KEY_BITMASK_SQL}"
            )
            .drop("key_hash", "filter_word", "filter_bits")
        )

    def _hash(self) -> Column:
        # Cast to the filter's key types, since equal numbers of different types hash differently.
        key_columns = (col(name).try_cast(dtype) for name, dtype in self._types.items())
        return xxhash64(*key_columns).alias("key_hash")
