"""Parquet tables with atomic writes.

Spark's built-in append and overwrite can leave partial output when a job fails. Here every write
goes to a new folder and becomes visible only once a small commit file references it::

    commits/0000000002.json
    data/write_id=0000000002-5f0c.../ano=2024/part-....parquet

Files are never modified or deleted, so a DataFrame read before a write keeps its snapshot.
Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from typing import NamedTuple, Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import explode

from emberline.operators.key_filter import KeyBloomFilter
from emberline.schema import to_ddl
from emberline.sources.folders import Folder, escape_glob_path

# Upserts and micro-batches produce many small writes. Once this many of the latest writes share a
# generation, they are compacted into one write of the next generation. This keeps the number of
# active folders low without rewriting the whole table.
WRITES_PER_MERGE = 16

# Generation assigned to bulk writes, which are excluded from automatic compaction.
_BULK_WRITE_ID = -1


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, upsert key and partition columns."""

    types: Mapping[str, str]
    key: Sequence[str] = ()
    partition_by: Sequence[str] = ()


class MicroBatchId(NamedTuple):
    """Identifies a micro-batch, so that a table can skip it when a restarted stream replays it."""

    stream_id: str
    batch_id: int


@dataclass(frozen=True)
class _Commit:
    version: int
    layout: dict
    writes: dict[str, int]  # active write ID -> generation, oldest first
    last_batches: dict[str, int]
    source_files: list[str]

    def successor(self) -> Self:
        return replace(self, version=self.version + 1, source_files=[])


class Table:
    """A handle to an existing table. Every call operates on the latest commit."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._known_commits = self._folder.count("commits/*.json")

    @classmethod
    def create(cls, spark: SparkSession, path: str, layout: TableLayout) -> Self:
        """Create an empty table if none exists; an existing table must have the same layout."""
        table = cls(spark, path)
        expected = json.loads(json.dumps(asdict(layout)))
        if table._commit_count() == 0:
            table._publish(
                _Commit(0, expected, writes={}, last_batches={}, source_files=[])
            )
        elif (actual := table._latest().layout) != expected:
            raise ValueError(
                f"The table at {path} has the layout {actual}, not {expected}"
            )
        return table

    def read(self) -> DataFrame:
        """Return the current snapshot of the table."""
        commit = self._latest()
        return self._rows(TableLayout(**commit.layout), list(commit.writes))

    def append(
        self,
        rows: DataFrame,
        source_files: Sequence[str] = (),
        batch: MicroBatchId | None = None,
    ) -> None:
        """Append rows, matching columns by name, and mark ``source_files`` as processed."""
        if self._latest().layout["key"]:
            raise ValueError("A table with a key takes upserts, not appends")
        self._add(rows, _BULK_WRITE_ID if batch is None else 0, source_files, batch)

    def upsert(
        self,
        rows: DataFrame,
        source_files: Sequence[str] = (),
        batch: MicroBatchId | None = None,
    ) -> None:
        """Upsert rows, replacing all existing rows with the same key. Keys must not be null."""
        if not self._latest().layout["key"]:
            raise ValueError("A table without a key takes appends, not upserts")
        self._add(rows, 0, source_files, batch)

    def replace(self, rows: DataFrame, source_files: Sequence[str] = ()) -> None:
        """Overwrite the table with ``rows`` and mark ``source_files`` as processed."""
        commit = self._latest().successor()
        writes = {self._write(commit, rows): _BULK_WRITE_ID}
        self._publish(replace(commit, writes=writes, source_files=[*source_files]))

    def compact(self) -> None:
        """Rewrite the current snapshot as one write, so that no upserts are merged on read."""
        self.replace(
            self.read().hint("rebalance", *self._latest().layout["partition_by"])
        )

    def is_new(self) -> bool:
        """Return whether the table has had no writes since it was created."""
        return self._commit_count() == 1

    def finished_files(self) -> DataFrame:
        """Return each processed ``source_file`` with the commit ``version`` that recorded it."""
        commits_df = self._spark.read.json(
            escape_glob_path(self._folder.child("commits")),
            schema="version bigint, source_files array<string>",
        )
        return commits_df.select(
            explode("source_files").alias("source_file"), "version"
        )

    def unfinished(self, names: Collection[str]) -> list[str]:
        """Return the unprocessed ``names``, sorted, without collecting all processed files."""
        if self.is_new() or not names:
            return sorted(names)
        names_df = self._spark.createDataFrame(pa.table({"source_file": list(names)}))
        unprocessed_df = names_df.join(
            self.finished_files(), "source_file", "left_anti"
        )
        return sorted(row.source_file for row in unprocessed_df.collect())

    def unused_folders(self) -> list[str]:
        """List the data folders of superseded or uncommitted writes, for a retention job."""
        active_folders = {
            _data_folder_path(write_id) for write_id in self._latest().writes
        }
        all_folders = self._folder.entries(_data_folder_path("*"))
        return [
            self._folder.child(name)
            for name in all_folders
            if name not in active_folders
        ]

    def _rows(self, layout: TableLayout, writes: Sequence[str]) -> DataFrame:
        if not layout.key or len(writes) <= 1:
            return self._scan(layout, writes).select(*layout.types)

        # Only the later writes are aggregated; the first one holds the bulk of the table.
        updates_df = self._scan(layout, writes[1:])
        latest_writes_df = updates_df.groupBy(*layout.key).agg(
            F.max("write_id").alias("newest_write_id")
        )

        def drop_superseded(df: DataFrame) -> DataFrame:
            is_latest = "newest_write_id IS NULL OR write_id = newest_write_id"
            joined_df = df.join(latest_writes_df, list(layout.key), "left")
            return joined_df.filter(is_latest).select(*layout.types)

        # Building a Bloom filter of all updated keys would defeat the reader's partition pruning.
        if layout.partition_by:
            return drop_superseded(self._scan(layout, writes))
        bloom_filter = KeyBloomFilter(updates_df, layout.key)
        earlier_df = self._scan(layout, writes[:-1])
        current_df = bloom_filter.others(earlier_df).union(
            self._scan(layout, writes[-1:])
        )
        return current_df.select(*layout.types).union(
            drop_superseded(bloom_filter.candidates(earlier_df))
        )

    def _scan(self, layout: TableLayout, writes: Sequence[str]) -> DataFrame:
        paths = [
            escape_glob_path(self._folder.child(_data_folder_path(write_id)))
            for write_id in writes
        ]
        if not paths:
            null_exprs = [
                f"CAST(NULL AS {dtype}) AS {name}"
                for name, dtype in layout.types.items()
            ]
            return self._spark.range(0).selectExpr(*null_exprs).limit(0)
        return (
            self._spark.read.schema(f"{to_ddl(layout.types)}, write_id string")
            .option("basePath", self._folder.child("data"))
            .parquet(*paths)
        )

    def _add(
        self,
        rows: DataFrame,
        generation: int,
        source_files: Sequence[str],
        batch: MicroBatchId | None,
    ) -> None:
        self._merge_small_writes()
        commit = self._latest().successor()
        last_batches = dict(commit.last_batches)
        if batch is not None:
            if batch.batch_id <= last_batches.get(batch.stream_id, -1):
                return
            last_batches[batch.stream_id] = batch.batch_id
        writes = commit.writes | {self._write(commit, rows): generation}
        self._publish(
            replace(
                commit,
                writes=writes,
                last_batches=last_batches,
                source_files=[*source_files],
            )
        )

    def _merge_small_writes(self) -> None:
        while True:
            commit = self._latest().successor()
            recent_writes = dict(list(commit.writes.items())[-WRITES_PER_MERGE:])
            generation = max(recent_writes.values(), default=_BULK_WRITE_ID)
            if (
                generation == _BULK_WRITE_ID
                or list(recent_writes.values()) != [generation] * WRITES_PER_MERGE
            ):
                return
            layout = TableLayout(**commit.layout)
            merged_df = self._rows(layout, list(recent_writes)).hint(
                "rebalance", *layout.partition_by
            )
            writes = dict(list(commit.writes.items())[:-WRITES_PER_MERGE])
            writes[self._write(commit, merged_df)] = generation + 1
            self._publish(replace(commit, writes=writes))

    def _write(self, commit: _Commit, rows: DataFrame) -> str:
        """Write the data files for a pending commit and return the write ID."""
        layout = TableLayout(**commit.layout)
        write_id = f"{commit.version:010d}-{uuid.uuid4().hex}"
        cast_exprs = [
            f"CAST({name} AS {dtype}) AS {name}" for name, dtype in layout.types.items()
        ]
        rows.selectExpr(*cast_exprs).write.partitionBy(*layout.partition_by).parquet(
            self._folder.child(_data_folder_path(write_id))
        )
        return write_id

    def _commit_count(self) -> int:
        while self._folder.has(_commit_file_path(self._known_commits)):
            self._known_commits += 1
        return self._known_commits

    def _latest(self) -> _Commit:
        count = self._commit_count()
        if count == 0:
            raise FileNotFoundError(f"There is no table at {self._folder.path}")
        return _Commit(
            **json.loads(self._folder.read_text(_commit_file_path(count - 1)))
        )

    def _publish(self, commit: _Commit) -> None:
        self._folder.publish_text(
            _commit_file_path(commit.version), json.dumps(asdict(commit))
        )


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the :class:`Table` at ``path``, falling back to plain Parquet if there is none."""
    try:
        return Table(spark, path).read()
    except FileNotFoundError:
        return spark.read.parquet(path)


def _commit_file_path(version: int) -> str:
    return f"commits/{version:010d}.json"


def _data_folder_path(write_id: str) -> str:
    return f"data/write_id={write_id}"
