"""Parquet sinks that a streaming query writes one micro-batch at a time.

Each micro-batch overwrites its own subdirectory, which makes writes idempotent: when Spark
replays the last batch after a restart, it replaces the earlier attempt without duplicating rows.
Readers only use committed subdirectories, so they never see a partially written batch.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, partial
from itertools import groupby

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, regexp_extract, to_date
from pyspark.sql.types import StructType

from wattmill.operators.ordering import last_per_key
from wattmill.operators.projection import union_by_name
from wattmill.operators.repeats import exclude_existing_keys
from wattmill.session import materialize, run_concurrently
from wattmill.sources.files import Folder
from wattmill.sources.lakehouse import (
    PARTITION_DAY,
    Lakehouse,
    list_partition_days,
    with_partition_day,
)

BATCH_ID = "batch_id"
# Retain a superseded batch for this many more batches so that slow readers can finish.
GRACE_BATCHES = 10
# Batches per compacted block in an append table. The layout of existing tables depends on this.
BATCHES_PER_BLOCK = 100
_BLOCK_COLUMN = "block"


class BatchTable(ABC):
    """Base class for tables stored as batch directories. Subclasses define how batches combine."""

    def __init__(self, lakehouse: Lakehouse, table_name: str):
        self._spark = lakehouse.spark
        self._folder = lakehouse.folder(table_name)
        self._schema: StructType | None = None

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write one micro-batch and return a DataFrame backed by the written files."""
        df.write.parquet(self._batch_folder(batch_id).location, "overwrite")
        self._schema = df.schema
        return self._scan([batch_id])

    def read(self, before: int | None = None) -> DataFrame | None:
        """Read the current table, or its state prior to batch `before`; None if no batches."""
        batch_ids = [bid for bid in self._completed() if before is None or bid < before]
        return self._content(batch_ids) if batch_ids else None

    def next_batch_id(self) -> int:
        """Return the ID following the latest committed batch, or 0 if there is none."""
        return max(self._completed(), default=-1) + 1

    @abstractmethod
    def _batch_folder(self, batch_id: int) -> Folder:
        """Return the output directory for a batch."""

    @abstractmethod
    def _completed(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""

    @abstractmethod
    def _content(self, batch_ids: list[int]) -> DataFrame:
        """Build the table contents from the given committed batches."""

    def _scan(self, batch_ids: Sequence[int]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(
            *[self._batch_folder(batch_id).location for batch_id in batch_ids]
        )


class AppendTable(BatchTable):
    """A table that appends each micro-batch as a `batch_id=<n>` partition.

    Each full block of batches is compacted once into a `block=<n>` partition, which readers use
    instead. One block later, the writer deletes the compacted batches that it wrote itself.
    Compacted batches from previous runs remain in storage but are no longer read.
    """

    def __init__(self, lakehouse: Lakehouse, table_name: str):
        super().__init__(lakehouse, table_name)
        self._withdrawals = cache(
            partial(AppendTable, lakehouse, f"{table_name}_withdrawn")
        )
        self._own_batches: set[int] = set()
        self._next_merge = BATCHES_PER_BLOCK

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        written_df = super().write(df, batch_id)
        self._note_added(batch_id)
        return written_df

    def adopt(self, source_dir: Folder, batch_id: int) -> None:
        """Move a Parquet directory into the table as a micro-batch, unless that batch exists."""
        if not self._batch_folder(batch_id).exists():
            source_dir.mark_committed()
            source_dir.move_to(self._batch_folder(batch_id))
            self._note_added(batch_id)

    def withdraw(self, keys: DataFrame, batch_id: int) -> DataFrame:
        """Write and return tombstones that soft-delete rows matching `keys` in earlier batches."""
        return self._withdrawals().write(keys, batch_id)

    def read_batches(self, batch_ids: Sequence[int]) -> DataFrame:
        """Read the given batches, including the `batch_id` column."""
        block_ids = sorted(filter(self._is_merged, set(map(_get_block_id, batch_ids))))
        compacted_ids, dfs = _get_batch_ids(block_ids), []
        if uncompacted_ids := [
            batch_id for batch_id in batch_ids if batch_id not in compacted_ids
        ]:
            dfs.append(
                self._scan(uncompacted_ids).withColumn(BATCH_ID, _batch_id_from_path())
            )
        if block_ids:
            df = self._spark.read.parquet(
                *[self._block_folder(n).location for n in block_ids]
            )
            dfs.append(
                df.filter(~col(BATCH_ID).isin(compacted_ids.difference(batch_ids)))
            )
        return union_by_name(dfs)

    def _batch_folder(self, batch_id: int) -> Folder:
        return self._folder.child(f"{BATCH_ID}={batch_id}")

    def _block_folder(self, block_id: int) -> Folder:
        return self._folder.child(f"{_BLOCK_COLUMN}={block_id}")

    def _is_merged(self, block_id: int) -> bool:
        return self._block_folder(block_id).is_committed()

    def _completed(self) -> list[int]:
        batch_ids = self._folder.partition_numbers(BATCH_ID)
        # Batches run sequentially, so every batch before a committed one is also committed.
        while batch_ids and not self._batch_folder(batch_ids[-1]).is_committed():
            batch_ids.pop()
        block_ids = filter(
            self._is_merged, self._folder.partition_numbers(_BLOCK_COLUMN)
        )
        return sorted(_get_batch_ids(block_ids).union(batch_ids))

    def _content(self, batch_ids: list[int]) -> DataFrame:
        df, tombstones = self.read_batches(batch_ids), self._withdrawals()
        if tombstone_batch_ids := [
            bid for bid in tombstones._completed() if bid <= batch_ids[-1]
        ]:
            keys_df = tombstones.read_batches(tombstone_batch_ids)
            conditions = [
                df[key].eqNullSafe(keys_df[key])
                for key in keys_df.columns
                if key != BATCH_ID
            ]
            df = df.join(
                keys_df, [*conditions, df[BATCH_ID] < keys_df[BATCH_ID]], "anti"
            )
        return df.drop(BATCH_ID)

    def _note_added(self, batch_id: int) -> None:
        self._own_batches.add(batch_id)
        if batch_id >= self._next_merge:
            self._merge_blocks_before(_get_block_id(batch_id))
            self._next_merge = batch_id + BATCHES_PER_BLOCK

    def _merge_blocks_before(self, current_block_id: int) -> None:
        """Compact earlier blocks and delete this writer's previously compacted batches.

        Only the latest batch can be replayed, so blocks before the current one are immutable.
        """
        for block_id, batch_ids in groupby(
            self._folder.partition_numbers(BATCH_ID), _get_block_id
        ):
            if self._is_merged(block_id):
                for batch_id in self._own_batches.intersection(batch_ids):
                    self._batch_folder(batch_id).remove()
                    self._own_batches.remove(batch_id)
            elif block_id < current_block_id:
                df = self.read_batches(list(batch_ids)).hint("rebalance")
                df.write.parquet(self._block_folder(block_id).location, "overwrite")


class RotatingTable(BatchTable):
    """A table that retains only the latest `needed` batches, plus a grace period.

    Subdirectories are reused as a ring buffer, so their number stays bounded. An empty marker
    file, created after the data is written, records which batch each slot contains.
    """

    def __init__(self, lakehouse: Lakehouse, table_name: str, needed: int = 1):
        super().__init__(lakehouse, table_name)
        self._slots = needed + GRACE_BATCHES

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        written_df = super().write(df, batch_id)
        self._batch_folder(batch_id).child(f"_batch_{batch_id}").touch()
        return written_df

    def _batch_folder(self, batch_id: int) -> Folder:
        return self._folder.child(f"slot_{batch_id % self._slots}")

    def _completed(self) -> list[int]:
        markers = self._folder.glob("slot_*/_batch_*")
        return sorted(int(name.removeprefix("_batch_")) for name in markers)


class SnapshotTable(RotatingTable):
    """A table in which each micro-batch is a full snapshot that replaces the previous one."""

    def _content(self, batch_ids: list[int]) -> DataFrame:
        return self._scan(batch_ids[-1:])


class UpsertTable(RotatingTable):
    """A merge-on-read table in which each micro-batch upserts rows by key.

    Each batch stores only its changes, and readers select the latest row per key. Every
    `full_every` batches, the changes are compacted into one batch to limit read amplification.
    If `by_day` names a timestamp key, a compacted batch contains only the days changed since the
    previous compaction, whose days are first written to an archive partitioned by day. Otherwise,
    a compacted batch contains all rows.
    """

    def __init__(
        self,
        lakehouse: Lakehouse,
        table_name: str,
        keys: Sequence[str],
        by_day: str | None = None,
        full_every: int = 50,
    ):
        super().__init__(lakehouse, table_name, needed=full_every)
        self._lakehouse = lakehouse
        self._archive = f"{table_name}/archive"
        self._keys = list(keys)
        self._by_day = by_day
        self._full_every = full_every

    def write(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Upsert one micro-batch and return the written rows.

        `df` must have at most one row per key. On compaction, the result also includes the rows
        merged from earlier batches.
        """
        if batch_id % self._full_every == 0:
            if previous_batch_ids := [
                bid for bid in self._completed() if bid < batch_id
            ]:
                df = self._fold(materialize(df), previous_batch_ids)
        layout = {
            "keys": self._keys,
            "by_day": self._by_day or "",
            "full_every": self._full_every,
        }
        batch_df = df.select(
            "*", lit(batch_id).cast("bigint").alias(BATCH_ID, metadata=layout)
        )
        return super().write(batch_df, batch_id).drop(BATCH_ID)

    def _content(self, batch_ids: list[int]) -> DataFrame:
        latest_df = self._newest(self._since_fold(batch_ids))
        if not self._lakehouse.exists(self._archive):
            return latest_df
        return self._revised(self._lakehouse.read(self._archive), latest_df)

    def _fold(self, df: DataFrame, previous_batch_ids: list[int]) -> DataFrame:
        base_batch_id, *delta_ids = self._since_fold(previous_batch_ids)
        latest_df = self._revised(self._newest([base_batch_id, *delta_ids]), df)
        if not self._by_day:
            return latest_df
        # If this write fails, the last compacted batch is still readable and has its days in full.
        self._lakehouse.rewrite_days(
            self._archive, self._newest([base_batch_id]), self._by_day
        )
        changes_df = (
            df.unionByName(self._scan(delta_ids).drop(BATCH_ID)) if delta_ids else df
        )
        days = list_partition_days(with_partition_day(changes_df, self._by_day))
        archived_df = self._lakehouse.read_days(self._archive, days, like=df).drop(
            PARTITION_DAY
        )
        day_filter = to_date(self._by_day).cast("string").isin(days)
        return self._revised(archived_df, latest_df.filter(day_filter))

    def _since_fold(self, batch_ids: list[int]) -> list[int]:
        base_batch_id = batch_ids[-1] - batch_ids[-1] % self._full_every
        return [batch_id for batch_id in batch_ids if batch_id >= base_batch_id]

    def _newest(self, batch_ids: list[int]) -> DataFrame:
        df = self._scan(batch_ids)
        if len(batch_ids) > 1:
            df = last_per_key(df, self._keys, [BATCH_ID])
        return df.drop(BATCH_ID)

    def _revised(self, existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return updates_df.unionByName(
            exclude_existing_keys(existing_df, updates_df, self._keys)
        )


def _get_block_id(batch_id: int) -> int:
    return batch_id // BATCHES_PER_BLOCK


def _get_batch_ids(block_ids: Iterable[int]) -> set[int]:
    return {
        block_id * BATCHES_PER_BLOCK + i
        for block_id in block_ids
        for i in range(BATCHES_PER_BLOCK)
    }


def _batch_id_from_path() -> Column:
    return regexp_extract("_metadata.file_path", rf"/{BATCH_ID}=(\d+)/[^/]+\z", 1).cast(
        "bigint"
    )


def write_all(
    dfs_by_table: Mapping[BatchTable, DataFrame], batch_id: int
) -> list[DataFrame]:
    """Write one micro-batch to multiple tables concurrently and return the written DataFrames."""
    writes = [partial(table.write, df, batch_id) for table, df in dfs_by_table.items()]
    return run_concurrently(next(iter(dfs_by_table.values())).sparkSession, writes)


def read_stream_table(lakehouse: Lakehouse, table_name: str) -> DataFrame | None:
    """Read a sink table, inferring its type from storage; None if no stream has written to it."""
    latest_df = SnapshotTable(lakehouse, table_name).read()
    if latest_df is None:
        return AppendTable(lakehouse, table_name).read()
    if BATCH_ID not in latest_df.columns:
        return latest_df
    return UpsertTable(
        lakehouse, table_name, **latest_df.schema[BATCH_ID].metadata
    ).read()


def register_stream_tables(lakehouse: Lakehouse) -> None:
    """Register each sink table's current contents as a temporary view named `layer_table`."""
    for table_name in lakehouse.table_names():
        df = read_stream_table(lakehouse, table_name)
        if df is not None:
            df.createOrReplaceTempView(table_name.replace(".", "_"))
