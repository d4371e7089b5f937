"""Incremental ingestion of files from factory delivery folders."""

from __future__ import annotations

from functools import partial
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    collect_list,
    collect_set,
    concat,
    count_if,
    lit,
    size,
    some,
    sort_array,
    substr,
    substring_index,
    when,
)

from wattmill.functions.numeric import percent
from wattmill.operators.projection import union_by_name
from wattmill.session import (
    default_settings,
    materialize,
    run_concurrently,
    get_parallelism,
)
from wattmill.sources import deliveries, feeds
from wattmill.sources.files import Folder
from wattmill.sources.lakehouse import Lakehouse
from wattmill.streaming.job import StreamJob
from wattmill.streaming.sinks import AppendTable, write_all

FACTORY_FOLDER_PREFIX = "factory/"
EXPECTED_FILES = ("energy_needs.csv", "solar_production.csv", "wind_production.csv")
AUDIT = "audit.factory_deliveries"
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _is_csv() -> Column:
    return col("file_name").endswith(".csv")


def filter_factory_lines(lines: DataFrame) -> DataFrame:
    """Filter landing lines to factory deliveries and strip the `factory/` prefix from `folder`."""
    folder = col("folder")
    return lines.filter(folder.startswith(FACTORY_FOLDER_PREFIX)).withColumn(
        "folder", substr(folder, lit(len(FACTORY_FOLDER_PREFIX) + 1))
    )


def delivery_audit(files: DataFrame) -> DataFrame:
    """Summarise the processed files per delivery and check that all expected files are present."""
    present_count = size(array_intersect("files_processed", lit(list(EXPECTED_FILES))))
    return (
        files.groupBy("folder", "file_name")
        .agg(F.sum("data_rows").alias("data_rows"))
        .groupBy("folder")
        .agg(
            sort_array(collect_list(when(_is_csv(), col("file_name")))).alias(
                "files_processed"
            ),
            count_if(_is_csv()).alias("file_count"),
            count_if(~_is_csv()).alias("skipped_files"),
            F.sum("data_rows").alias("data_rows"),
        )
        .withColumn(
            "completeness_pct", percent(present_count, lit(len(EXPECTED_FILES)))
        )
        .withColumn(
            "audit_status",
            when(present_count == len(EXPECTED_FILES), "OK").otherwise("INCOMPLET"),
        )
    )


class FolderIngest(StreamJob):
    """Append each new CSV file under `root` to the bronze table named after the file.

    The stream's checkpoint tracks processed files, so later runs only load new ones. Tables
    without a declared schema store raw lines. There may be any number of them, so they are staged
    in a single write partitioned by file name, and each partition is then moved to its table.
    """

    name = "factory_ingest"
    inputs = ("path", "block", "value")

    def __init__(self, lakehouse: Lakehouse, root: Folder):
        super().__init__(lakehouse)
        self.root = root
        self.files = AppendTable(lakehouse, "audit.factory_files")
        self.quarantine = AppendTable(lakehouse, "quarantine.factory_lines")
        self._bronze: dict[str, AppendTable] = {}

    def read(self, name: str) -> DataFrame | None:
        """Read the bronze table for `<name>.csv` files, or return None before the first load."""
        return self._table(name).read()

    def not_yet_taken(self, lines: DataFrame) -> DataFrame:
        """Filter out landing lines from files that have already been ingested."""
        ingested = self.files.read()
        return (
            lines
            if ingested is None
            else lines.join(ingested, ["folder", "file_name"], "left_anti")
        )

    def run(self) -> DataFrame:
        """Ingest all new files, then overwrite and return the audit table."""
        spark = self.lakehouse.spark
        # By default, Spark starts one task for every folder and file that it lists.
        listing_conf = {_LISTING_PARALLELISM_KEY: str(get_parallelism(spark))}
        if self.root.exists():
            with default_settings(spark, listing_conf):
                self.start(
                    deliveries.stream_csv_lines(spark, self.root)
                ).awaitTermination()
        self.finish()
        return self.result()

    def store(self, batch: DataFrame, batch_id: int) -> None:
        lines = materialize(
            deliveries.add_line_metadata(batch, self.root).withColumn(
                "folder", concat(lit(FACTORY_FOLDER_PREFIX), "folder")
            )
        )
        file_name = col("file_name")
        is_record = _is_csv() & feeds.is_data_line()
        has_schema = feeds.is_feed_file()
        feed_name = when(has_schema, substring_index(file_name, ".", 1))
        is_schemaless = _is_csv() & ~has_schema
        batch_feeds, any_schemaless = lines.agg(
            collect_set(feed_name), some(is_schemaless)
        ).first()

        writes = {
            self.files: lines.groupBy("folder", file_name).agg(
                count_if(is_record).alias("data_rows")
            ),
        }
        for feed in batch_feeds:
            writes[self._table(feed)] = feeds.valid_records(
                lines, feed, ["folder", "line_no"]
            )
        if batch_feeds:
            writes[self.quarantine] = union_by_name(
                [feeds.get_rejected_lines(lines, f) for f in batch_feeds]
            )
        if any_schemaless:
            self._store_raw(lines.filter(is_schemaless & is_record), batch_id)
        write_all(writes, batch_id)

    def finish(self) -> None:
        files = self.files.read()
        if files is None:
            schema = "folder string, file_name string, data_rows bigint"
            files = self.lakehouse.spark.createDataFrame([], schema)
        self.lakehouse.replace(AUDIT, delivery_audit(files))

    def result(self) -> DataFrame:
        return self.lakehouse.read(AUDIT)

    def _store_raw(self, lines: DataFrame, batch_id: int) -> None:
        staging = self.lakehouse.folder(f"staging.{self.name}")
        staged_lines = lines.withColumn("name", col("file_name"))
        staged_lines.write.parquet(staging.location, "overwrite", partitionBy="name")
        move_tasks = []
        for partition in staging.names("name="):
            table = self._table(
                unquote(partition.removeprefix("name=")).removesuffix(".csv")
            )
            move_tasks.append(partial(table.adopt, staging.child(partition), batch_id))
        run_concurrently(lines.sparkSession, move_tasks)

    def _table(self, name: str) -> AppendTable:
        """Return the bronze table for `name`, percent-encoding its folder name (`%` if empty)."""
        if name not in self._bronze:
            folder_name = quote(name, safe="").replace(".", "%2E") or "%"
            self._bronze[name] = AppendTable(
                self.lakehouse, f"factory_bronze.{folder_name}"
            )
        return self._bronze[name]
