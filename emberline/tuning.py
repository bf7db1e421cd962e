"""Session settings that control execution strategies without affecting results."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class IntSetting(NamedTuple):
    """An integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def value(self, spark: SparkSession) -> int:
        """Return the session's configured value, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# Maximum measured size, in bytes, at which a lookup table is broadcast.
BROADCAST_BYTES = IntSetting("spark.emberline.broadcastBytes", 48 * 2**20)

# Rows per salt value when a shuffle lookup join spreads a skewed key across tasks.
ROWS_PER_SALT = IntSetting("spark.emberline.rowsPerSalt", 200_000)

# Spatial search uses brute force for groups with no more pairs than this many rows would produce.
GROUP_LIMIT = IntSetting("spark.emberline.groupLimit", 1024)

# Number of graph edges a task processes at a time when computing connected components.
LINKS_PER_CHUNK = IntSetting("spark.emberline.linksPerChunk", 2_000_000)

# Maximum total training rows per core for models to be fitted concurrently.
FIT_ROWS_PER_CORE = IntSetting("spark.emberline.fitRowsPerCore", 3_000_000)

# Archived exports with more lines than this are unpacked in parts, with one task per part.
LINES_PER_PART = IntSetting("spark.emberline.linesPerPart", 250_000)

# Number of hash buckets for keyed streaming state. Cannot be changed after a stream's first run.
STATE_BUCKETS = IntSetting("spark.emberline.stateBuckets", 16)
