"""Streaming jobs that ingest raw device messages and site readings into tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, concat_ws, count, hour, lit, when, xxhash64

from wattmill.operators.lookups import prefilter_by_keys
from wattmill.operators.projection import union_by_name
from wattmill.operators.repeats import deduplicate_and_flag_new, filter_new_rows
from wattmill.plans.consumption import cleaning
from wattmill.session import materialize
from wattmill.sources import messages
from wattmill.sources.lakehouse import (
    PARTITION_DAY,
    PARTITION_HOUR,
    Lakehouse,
    with_partition_day,
)
from wattmill.sources.tables import SCHEMAS, column_types
from wattmill.streaming.job import StreamJob
from wattmill.streaming.sinks import AppendTable, write_all


class HubIngest(StreamJob):
    """Decode hub messages into one typed table per device kind and quarantine rejected lines."""

    name = "hub_ingest"
    inputs = messages.HUB_LINE_COLUMNS

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse)
        self.tables = {
            kind: AppendTable(lakehouse, f"bronze.{kind}_messages")
            for kind in messages.FORMATS
        }
        self.quarantine = AppendTable(lakehouse, "quarantine.hub_messages")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        decoded_df = messages.decode(stream_df)
        return decoded_df.withColumn(
            "line_text", when(~col("accepted"), col("line_text"))
        )

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        decoded_df = materialize(batch_df)
        dfs_by_table = {
            table: messages.rename_message_fields(
                messages.filter_accepted_messages(decoded_df, kind), kind
            )
            for kind, table in self.tables.items()
        }
        rejected_df = decoded_df.filter(~col("accepted")).select(
            *messages.HUB_LINE_COLUMNS
        )
        write_all({**dfs_by_table, self.quarantine: rejected_df}, batch_id)

    def result(self) -> DataFrame:
        """Return all accepted and quarantined lines with the columns common to all device kinds."""
        accepted_dfs = [
            table.read()
            .withColumnRenamed(messages.FORMATS[kind].main_temperature, "temperature_c")
            .withColumns({"device_kind": lit(kind), "accepted": lit(True)})
            for kind, table in self.tables.items()
        ]
        rejected_df = self.quarantine.read().withColumn("accepted", lit(False))
        common_cols = [
            "device_id",
            "event_time",
            "plant_name",
            "power_kw",
            "temperature_c",
            "anomaly",
        ]
        return union_by_name([*accepted_dfs, rejected_df]).select(
            "line_id", "device_kind", "accepted", *common_cols
        )

    def events(self) -> DataFrame:
        """Return accepted messages cast to the `device_events` schema used by all dashboards."""
        message_dfs = [
            table.read().withColumn("device_kind", lit(kind))
            for kind, table in self.tables.items()
        ]
        target_types = column_types(SCHEMAS["device_events"])
        events_df = union_by_name(message_dfs).withColumnRenamed("line_id", "event_id")
        return events_df.select(
            *[col(name).try_cast(target_types[name]) for name in target_types]
        )


class DualPathIngest(StreamJob):
    """Write biogas messages to both a raw table and a filtered, renamed table for analysts."""

    name = "dual_path_ingest"
    inputs = messages.HUB_LINE_COLUMNS

    def __init__(self, lakehouse: Lakehouse):
        super().__init__(lakehouse)
        self.direct = AppendTable(lakehouse, "bronze.biogas_direct")
        self.transformed = AppendTable(lakehouse, "silver.biogas_transformed")

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return messages.filter_accepted_messages(messages.decode(stream_df), "biogas")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        raw_df = materialize(batch_df)
        transformed_df = messages.rename_message_fields(raw_df, "biogas").dropna(
            subset=["power_kw"]
        )
        write_all({self.direct: raw_df, self.transformed: transformed_df}, batch_id)

    def result(self) -> DataFrame:
        """Reconcile the direct and transformed tables."""
        direct_df = messages.rename_message_fields(self.direct.read(), "biogas")
        return reconcile(direct_df, self.transformed.read())


def reconcile(direct_df: DataFrame, transformed_df: DataFrame) -> DataFrame:
    """Compare message counts and mean power per device, including devices in only one path."""

    def aggregate_by_device(df: DataFrame, prefix: str) -> DataFrame:
        return df.groupBy("device_id").agg(
            count("*").alias(f"{prefix}_count"),
            avg("power_kw").alias(f"{prefix}_avg_power_kw"),
        )

    power_diff = col("transformed_avg_power_kw") - col("direct_avg_power_kw")
    return (
        aggregate_by_device(direct_df, "direct")
        .join(aggregate_by_device(transformed_df, "transformed"), "device_id", "full")
        .fillna(0, ["direct_count", "transformed_count"])
        .select(
            "device_id",
            "direct_count",
            "transformed_count",
            (col("transformed_count") - col("direct_count")).alias("count_diff"),
            "direct_avg_power_kw",
            "transformed_avg_power_kw",
            F.round(power_diff, 2).alias("power_diff_kw"),
        )
    )


class DeduplicatedReadings(StreamJob):
    """Clean and deduplicate site readings, regardless of how late a duplicate arrives.

    Tracking every reading in Spark's state store would make it grow unbounded, and a watermark
    would miss late duplicates. Each batch is deduplicated against the target table instead: it
    scans only its own hourly partitions and shuffles only rows matching its sites and timestamps.
    """

    name = "unique_readings"
    inputs = cleaning.RAW_COLUMNS
    table = "silver.unique_readings"

    def transform(self, stream_df: DataFrame) -> DataFrame:
        valid_df = cleaning.filter_valid_readings(stream_df).select(
            *cleaning.CLEAN_COLUMNS
        )
        with_day_df = with_partition_day(valid_df, "reading_time")
        return with_day_df.withColumn(PARTITION_HOUR, hour("reading_time"))

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lakehouse.append(
            self.table,
            filter_new_rows(
                deduplicate_and_flag_new(batch_df, self.possible_repeats(batch_df))
            ),
        )

    def possible_repeats(self, batch_df: DataFrame) -> DataFrame:
        """Return the stored readings that rows in the batch may duplicate."""
        partition_key = concat_ws(" ", PARTITION_DAY, PARTITION_HOUR)
        batch_partitions = [
            partition
            for (partition,) in batch_df.select(partition_key).distinct().collect()
        ]
        days = {partition.split()[0] for partition in batch_partitions}
        existing_df = self.lakehouse.read_days(self.table, days, like=batch_df).filter(
            partition_key.isin(batch_partitions)
        )
        key_hash = xxhash64("site_id", "reading_time").alias("at")
        return prefilter_by_keys(
            existing_df.select("*", key_hash), batch_df.select(key_hash), "at"
        ).drop("at")

    def result(self) -> DataFrame:
        return self.lakehouse.read(self.table)
