"""Ingestion of raw CSV lines from the landing zone into one typed bronze table per feed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lit,
    substring_index,
)

from wattmill.operators.projection import union_by_name
from wattmill.sources import feeds
from wattmill.sources.csv_tables import count_nulls
from wattmill.sources.lakehouse import Lakehouse

QUARANTINE = "quarantine.landing_lines"


def store_feeds(
    lakehouse: Lakehouse, lines: DataFrame, feed_names: Sequence[str]
) -> list[DataFrame]:
    """Overwrite the given feeds' bronze tables with their valid records and return the tables."""
    tables = {f"bronze.{feed}": feeds.valid_records(lines, feed) for feed in feed_names}
    return lakehouse.replace_all(tables)


def load_all_feeds(lakehouse: Lakehouse, lines: DataFrame) -> DataFrame:
    """Overwrite every feed's bronze table and the quarantine table, and return a load manifest.

    The landing zone is scanned once and written to a staging table partitioned by file name, so
    each feed reads only its own partition.
    """
    staging_path = lakehouse.folder("staging.landing_lines").location
    lines.filter(feeds.is_feed_file()).write.parquet(
        staging_path, "overwrite", partitionBy="file_name"
    )
    staged = lakehouse.spark.read.schema(lines.schema).parquet(staging_path)

    tables = {
        QUARANTINE: union_by_name(
            [feeds.get_rejected_lines(staged, feed) for feed in feeds.FEED_SCHEMAS]
        )
    }
    tables |= {
        f"bronze.{feed}": feeds.valid_records(staged, feed)
        for feed in feeds.FEED_SCHEMAS
    }
    quarantined, *bronze_tables = lakehouse.replace_all(tables)
    return _build_manifest(
        staged, dict(zip(feeds.FEED_SCHEMAS, bronze_tables, strict=True)), quarantined
    )


def _build_manifest(
    lines: DataFrame, tables: dict[str, DataFrame], quarantined: DataFrame
) -> DataFrame:
    feed_name = substring_index("file_name", ".", 1).alias("feed")
    file_counts = lines.groupBy(feed_name).agg(
        count_distinct("folder").alias("file_count")
    )
    reject_counts = quarantined.groupBy(feed_name).agg(
        count_if(col("reject_reason") == feeds.BAD_SHAPE).alias("bad_shape_rows"),
        count_if(col("reject_reason") == feeds.BAD_VALUE).alias("bad_value_rows"),
    )
    table_stats = [
        table.select(
            lit(feed).alias("feed"),
            count("*").alias("valid_rows"),
            count_nulls(feeds.field_names(feed)).alias("null_cells"),
        )
        for feed, table in tables.items()
    ]
    count_columns = ["valid_rows", "bad_shape_rows", "bad_value_rows", "null_cells"]
    return (
        file_counts.join(union_by_name(table_stats), "feed", "left")
        .join(reject_counts, "feed", "left")
        .select("feed", "file_count", *count_columns)
        .fillna(0, count_columns)
    )
