"""Named Parquet tables under one root directory, with writes that make jobs safe to rerun."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, to_date, xxhash64
from pyspark.sql.types import StructType

from wattmill.functions.numeric import settled
from wattmill.operators.projection import union_by_name
from wattmill.operators.repeats import exclude_existing_keys
from wattmill.session import (
    materialize,
    new_run_folder,
    prepare_session,
    run_concurrently,
)
from wattmill.sources.files import Folder

log = logging.getLogger(__name__)

PARTITION_DAY = "partition_day"
PARTITION_HOUR = "partition_hour"
# Spark's placeholder for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Below this row count per file, compaction is worth a shuffle.
SMALL_FILE_ROWS = 10_000


class Lakehouse:
    """Tables named `layer.table`, each stored in `root/layer/table`.

    `root` defaults to a new directory under `spark.checkpoint.dir`.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        prepare_session(spark)
        self.spark = spark
        self.root = Folder(spark, root or new_run_folder(spark))
        self._schemas: dict[str, StructType] = {}

    def folder(self, table: str) -> Folder:
        """Return the directory of a table."""
        return self.root.child(table.replace(".", "/", 1))

    def table_names(self) -> list[str]:
        """List the tables that have a directory, including uncommitted ones."""
        return [
            f"{layer}.{name}"
            for layer in filter(str.isidentifier, self.root.names())
            for name in filter(str.isidentifier, self.root.child(layer).names())
        ]

    def exists(self, table: str) -> bool:
        """Return whether the table has a committed write."""
        return self.folder(table).is_committed()

    def read(self, table: str) -> DataFrame:
        """Read a table, raising `FileNotFoundError` if it is missing or uncommitted."""
        if not self.exists(table):
            raise FileNotFoundError(
                f"No complete table {table} in {self.root.location}."
            )
        return self._scan(table).drop(PARTITION_DAY, PARTITION_HOUR)

    def read_days(
        self, table: str, days: Iterable[str], like: DataFrame | None = None
    ) -> DataFrame:
        """Read the given day partitions of a table.

        Files in other partitions are never listed, so the cost does not grow with table history.
        Missing partitions yield no rows, and rows from an interrupted write are included. If
        `like` supplies the schema, the table does not have to exist yet.
        """
        folder = self.folder(table)
        requested_partitions = {f"{PARTITION_DAY}={day}" for day in days}
        paths = [
            f"{folder.location}/{name}"
            for name in folder.names()
            if name in requested_partitions
        ]
        if not paths:
            return (self.read(table) if like is None else like).limit(0)
        schema = None if like is None else like.schema
        return self.spark.read.load(paths, "parquet", schema, basePath=folder.location)

    def replace(
        self, table: str, df: DataFrame, by_day: str | None = None
    ) -> DataFrame:
        """Create or overwrite a table and return its stored contents.

        `by_day` is the date or timestamp column used to partition the table by day.
        """
        self._write(table, with_partition_day(df, by_day), "overwrite")
        return self.read(table)

    def replace_days(self, table: str, df: DataFrame, by_day: str) -> DataFrame:
        """Add or overwrite only the day partitions present in `df` and return the full table."""
        self.rewrite_days(table, df, by_day)
        return self.read(table)

    def rewrite_days(
        self,
        table: str,
        df: DataFrame,
        by_day: str,
        also: Sequence[str] = (),
        day_rows: int = 0,
    ) -> None:
        """Add or overwrite the day partitions in `df`, and truncate any others listed in `also`.

        `day_rows` is the estimated row count per day. If it is large enough for every core to
        fill its own file, the data is written without a shuffle.
        """
        df = with_partition_day(df, by_day)
        folder = self.folder(table)
        self._write(table, df, "overwrite", overwrite="dynamic", day_rows=day_rows)
        for day in set(also) - set(list_partition_days(df)) if also else ():
            if (stale_partition := folder.child(f"{PARTITION_DAY}={day}")).exists():
                df.drop(PARTITION_DAY).limit(0).write.parquet(
                    stale_partition.location, "overwrite"
                )
        # Spark writes no `_SUCCESS` marker after a dynamic partition overwrite.
        folder.mark_committed()

    def replace_all(
        self, tables: Mapping[str, DataFrame], by_day: Mapping[str, str] | None = None
    ) -> list[DataFrame]:
        """Overwrite independent tables concurrently and return their stored contents in order.

        `by_day` maps each partitioned table to the column used to partition it by day.
        """
        by_day = by_day or {}
        writes = [
            partial(self.replace, name, tables[name], by_day.get(name))
            for name in tables
        ]
        return run_concurrently(self.spark, writes)

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows without deduplication. The caller must ensure they are not already stored."""
        self._write(table, df, "append")

    def append_new(
        self, table: str, df: DataFrame, keys: Sequence[str], by_day: str | None = None
    ) -> DataFrame:
        """Append the rows whose `keys` are not yet in the table and return its stored contents.

        Rows from an interrupted attempt count as existing, so a retry appends only the rest. With
        `by_day`, only the day partitions present in `df` are scanned, so rows with the same key
        must have the same `by_day` value.
        """
        df = with_partition_day(df, by_day)
        if self.folder(table).exists():
            self._schemas[table] = df.schema
            if by_day:
                df = materialize(df)
                existing_df = self.read_days(table, list_partition_days(df), like=df)
            else:
                existing_df = self._scan(table)
            df = exclude_existing_keys(df, existing_df, keys)
        self.append(table, df)
        return self.read(table)

    def append_and_compare(
        self, table: str, df: DataFrame, keys: Sequence[str], by_day: str
    ) -> DataFrame:
        """Run `append_new` and report how many existing rows differ from the incoming ones.

        Appended rows are never updated, even if late-arriving data changes their values. From the
        second run on, `audit.<name>_outdated` holds the count of these stale rows.
        """
        if self.exists(table):
            df = materialize(with_partition_day(df, by_day))
            existing_df = self.read_days(table, list_partition_days(df), like=df)
            hash_columns = [
                settled(name, 6) if dtype == "double" else name
                for name, dtype in df.dtypes
            ]
            hashed_df = union_by_name([df, existing_df]).select(
                *keys, xxhash64(*hash_columns).alias("version")
            )
            has_changed = (F.min("version") != F.max("version")).alias("differs")
            outdated_count_df = (
                hashed_df.groupBy(*keys).agg(has_changed).select(count_if("differs"))
            )
            self.report(
                f"{table.partition('.')[2]}_outdated",
                outdated_count_df.toDF("outdated_rows"),
            )
        return self.append_new(table, df, keys, by_day)

    def report(self, name: str, metrics_df: DataFrame) -> Row:
        """Write one row of run metrics to `audit.<name>`, then log and return it."""
        row = self.replace(f"audit.{name}", metrics_df).first()
        log.info("%s: %s", name, row.asDict())
        return row

    def row_counts(self, tables: Iterable[str]) -> DataFrame:
        """Return the row count of each table, reading little more than the Parquet footers."""
        return union_by_name(
            [
                self.read(table).select(
                    lit(table).alias("table_name"), count("*").alias("row_count")
                )
                for table in tables
            ]
        )

    def register(self) -> list[str]:
        """Register every committed batch table for SQL as `layer.table` and return the names.

        They are views in the session catalog, so dropping one never touches its files.
        """
        tables = list(filter(self.exists, self.table_names()))
        for table in tables:
            escaped_path = self.folder(table).location.replace("`", "``")
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {table.partition('.')[0]}")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {table} AS TABLE parquet.`{escaped_path}`"
            )
        return tables

    def _scan(self, table: str) -> DataFrame:
        reader = self.spark.read
        if table in self._schemas:
            reader = reader.schema(self._schemas[table])
        return reader.parquet(self.folder(table).location)

    def _write(
        self,
        table: str,
        df: DataFrame,
        mode: str,
        overwrite: str = "static",
        day_rows: int = 0,
    ) -> None:
        """Write `df`, partitioned by `partition_day` and `partition_hour` where present."""
        folder = self.folder(table)
        self._schemas[table] = df.schema
        partition_columns = [
            column for column in (PARTITION_DAY, PARTITION_HOUR) if column in df.columns
        ]
        if not partition_columns:
            df.write.parquet(folder.location, mode)
            return
        files_per_day = day_rows // SMALL_FILE_ROWS
        if files_per_day >= self.spark.sparkContext.defaultParallelism:
            output_df = df.coalesce(files_per_day)
        else:
            # Rebalance to compact small partitions and split skewed ones across multiple tasks.
            output_df = df.hint("rebalance", *partition_columns)
        writer = output_df.write.partitionBy(*partition_columns)
        writer.option("partitionOverwriteMode", overwrite).parquet(
            folder.location, mode
        )
        if not folder.names(PARTITION_DAY):
            # An empty partitioned write creates no files, so add one to give readers a schema.
            null_partition = folder.child(
                "/".join(f"{column}={_NULL_PARTITION}" for column in partition_columns)
            )
            df.drop(*partition_columns).limit(0).write.parquet(null_partition.location)


def with_partition_day(df: DataFrame, by_day: str | None) -> DataFrame:
    """Add a `partition_day` column derived from the `by_day` column, if one is given."""
    return df.withColumn(PARTITION_DAY, to_date(by_day)) if by_day else df


def list_partition_days(df: DataFrame) -> list[str]:
    """List the distinct `partition_day` values in `df`, as they appear in directory names."""
    days_df = (
        df.select(PARTITION_DAY).distinct().select(col(PARTITION_DAY).cast("string"))
    )
    return [day or _NULL_PARTITION for (day,) in days_df.collect()]


def publish_view(name: str, df: DataFrame) -> DataFrame:
    """Register `df` as the temporary view `name` and return it."""
    df.createOrReplaceTempView(name)
    return df
