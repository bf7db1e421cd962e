"""Micro-batch and partitioning helpers shared by the streaming jobs."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, pmod, xxhash64
from pyspark.sql.streaming import DataStreamWriter

from emberline.functions.times import month_start
from emberline.sources.tables import MicroBatchId, TableLayout
from emberline.workspace import temporary_stages

# Spark sets this local property on the micro-batch thread. Its value is stable across restarts.
_STREAM_ID_PROPERTY = "sql.streaming.queryId"


def for_each_batch(
    stream: DataFrame, folder: str, handle: Callable[[DataFrame, MicroBatchId], None]
) -> DataStreamWriter:
    """Call ``handle`` on each micro-batch. The last batch is replayed after a failure.

    Staged data is cleaned up after each batch so that the stream does not fill up the workspace.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _STREAM_ID_PROPERTY
        )
        with temporary_stages():
            handle(batch_df, MicroBatchId(stream_id or folder, batch_id))

    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def build_monthly_layout(
    column_types: Mapping[str, str], key: Sequence[str] = ()
) -> TableLayout:
    """Build a layout partitioned by month.

    The month is added to the key, if any, so that partition pruning also applies to past upserts.
    """
    return TableLayout(
        {**column_types, "month_start": "date"},
        key=[*key, "month_start"] if key else [],
        partition_by=["month_start"],
    )


def repartition_by_month(df: DataFrame) -> DataFrame:
    """Add ``month_start`` and rebalance on it, so that each batch writes few files."""
    return df.withColumn("month_start", month_start("data")).hint(
        "rebalance", "month_start"
    )


class HashBuckets(NamedTuple):
    """Hash-partitions stored state on a column, so that a batch reads only the buckets it needs."""

    column: str
    count: int

    @property
    def name(self) -> str:
        """The bucket column name. It includes the count, so a mismatch fails the layout check."""
        return f"bucket_of_{self.count}"

    def layout(
        self, column_types: Mapping[str, str], key: Sequence[str] = ()
    ) -> TableLayout:
        """Build a layout partitioned by bucket.

        The bucket is added to the key, if any, so that pruning also applies to past upserts.
        """
        full_key = [*key, self.name] if key else []
        return TableLayout(
            {**column_types, self.name: "int"}, full_key, partition_by=[self.name]
        )

    def arrange(self, df: DataFrame) -> DataFrame:
        """Add the bucket column, rebalance on it and sort within partitions for writing."""
        rebalanced_df = self._assign(df).hint("rebalance", self.name)
        return rebalanced_df.sortWithinPartitions(self.name, self.column)

    def named_by(self, batch_df: DataFrame) -> Column:
        """Return a predicate that selects the buckets that a batch's rows hash to."""
        bucket_ids = self._assign(batch_df).select(collect_set(self.name)).first()[0]
        return col(self.name).isin(bucket_ids)

    def _assign(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self.name, pmod(xxhash64(self.column), self.count).cast("int")
        )
