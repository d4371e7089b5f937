"""Date-partitioned silver and gold history tables, updated incrementally as readings arrive."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    avg,
    count,
    count_if,
    to_date,
    trunc,
    xxhash64,
)

from wattmill.functions.numeric import null_to_zero
from wattmill.functions.times import HOUR, floor_time
from wattmill.operators.projection import union_by_name
from wattmill.operators.repeats import deduplicate_and_flag_new, filter_new_rows
from wattmill.plans.consumption import cleaning, gold, hourly
from wattmill.session import run_concurrently
from wattmill.sources.lakehouse import (
    PARTITION_DAY,
    Lakehouse,
    list_partition_days,
    with_partition_day,
)
from wattmill.sources.tables import read_tables
from wattmill.streaming.job import StreamJob

RECEIVED_READINGS = "history.received_readings"
SITE_HOURS = "history.site_hours"
CLEAN_READINGS = "history.site_readings_clean"
ENRICHED_HOURS = "history.site_hourly_enriched"
DAILY_BY_TYPE = "history.daily_by_type"
CURTAILMENT = "history.curtailment"
# Number of subsequent days that a reading affects through rolling baselines and lag features.
LOOKBACK_DAYS = max(hourly.BASELINE_HOURS, *hourly.LAG_HOURS.values()) // 24


class SiteHistory(StreamJob):
    """Streaming job that maintains clean readings, enriched hourly data and two gold tables.

    Each micro-batch reads only the date partitions it needs and overwrites only those it can
    affect. All tables derive from the stored readings and the batch itself, so retrying an
    interrupted batch restores consistency. Each layer reads the previous layer's files, so no
    extra copy is persisted.
    """

    name = "site_history"
    inputs = cleaning.RAW_COLUMNS

    def __init__(self, lakehouse: Lakehouse, data_dir: str):
        super().__init__(lakehouse)
        self.data_dir = data_dir

    def transform(self, stream: DataFrame) -> DataFrame:
        return with_partition_day(
            cleaning.filter_valid_readings(stream), "reading_time"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        lakehouse = self.lakehouse
        spark = batch.sparkSession
        batch_days = list_partition_days(batch)
        flagged = deduplicate_and_flag_new(
            batch, lakehouse.read_days(RECEIVED_READINGS, batch_days, like=batch)
        )
        lakehouse.append(RECEIVED_READINGS, filter_new_rows(flagged))

        clean = lakehouse.read_days(RECEIVED_READINGS, batch_days, like=batch).select(
            *cleaning.CLEAN_COLUMNS
        )
        hours = hourly.aggregate_site_hours(clean)
        overwrite = lakehouse.rewrite_days
        readings_per_day, site_hours_per_day = _estimate_rows_per_day(
            clean, len(batch_days)
        )
        overwrite_hourly = partial(
            overwrite, by_day="hour_start", day_rows=site_hours_per_day
        )
        silver_writes = [
            partial(
                overwrite,
                CLEAN_READINGS,
                clean,
                "reading_time",
                day_rows=readings_per_day,
            ),
            partial(overwrite_hourly, SITE_HOURS, hours),
        ]
        run_concurrently(spark, silver_writes)

        affected_days = _shift_dates(batch_days, range(LOOKBACK_DAYS + 1))
        input_days = _shift_dates(affected_days, range(-LOOKBACK_DAYS, 1))
        table_names = ("market_prices", "maintenance_events", "weather_hours", "sites")
        prices, *lookups = read_tables(lakehouse.spark, self.data_dir, *table_names)
        stored_hours = lakehouse.read_days(SITE_HOURS, input_days, like=hours).drop(
            PARTITION_DAY
        )
        enriched = hourly.enrich(hourly.with_prices(stored_hours, prices), *lookups)
        day = to_date("hour_start").cast("string")
        overwrite_hourly(ENRICHED_HOURS, enriched.filter(day.isin(affected_days)))

        read_enriched = partial(lakehouse.read_days, ENRICHED_HOURS, like=enriched)
        gold_writes = [
            partial(
                overwrite,
                DAILY_BY_TYPE,
                gold.daily_by_type(read_enriched(batch_days)),
                "report_date",
            ),
            # A late reading can remove a day's last curtailable hour, so overwrite empty days too.
            partial(
                overwrite_hourly,
                CURTAILMENT,
                gold.curtailment(read_enriched(affected_days)),
                also=batch_days,
            ),
        ]
        run_concurrently(spark, gold_writes)

    def result(self) -> DataFrame:
        return weekly_report(
            self.lakehouse.read(ENRICHED_HOURS), self.lakehouse.read(CURTAILMENT)
        )

    def week(self, day: date) -> DataFrame:
        """Return the report for the week containing `day`, reading only its seven partitions."""
        dates = _shift_dates(
            [day.isoformat()], range(-day.weekday(), 7 - day.weekday())
        )
        return weekly_report(
            *[self.lakehouse.read_days(t, dates) for t in (ENRICHED_HOURS, CURTAILMENT)]
        )


def weekly_report(enriched: DataFrame, curtailments: DataFrame) -> DataFrame:
    """Aggregate load, anomalies and potential curtailment gain by site and Monday-based week."""
    hours = enriched.select(
        *hourly.SITE_HOUR_KEY, "avg_mw", "max_mw", "baseline_7d_mw", "is_anomaly"
    )
    return (
        union_by_name(
            [hours, curtailments.select(*hourly.SITE_HOUR_KEY, "potential_gain_eur")]
        )
        .groupBy("site_id", trunc("hour_start", "week").alias("week_start"))
        .agg(
            count("avg_mw").alias("hour_count"),
            count_if("is_anomaly").alias("anomaly_count"),
            F.sum("avg_mw").alias("total_mwh"),
            F.max("max_mw").alias("peak_mw"),
            avg("baseline_7d_mw").alias("avg_baseline_mw"),
            null_to_zero(F.sum("potential_gain_eur")).alias("curtailment_gain_eur"),
        )
    )


def _estimate_rows_per_day(readings: DataFrame, day_count: int) -> list[int]:
    """Estimate the average number of readings and site hours per day, for sizing output files."""
    site_hour_hash = xxhash64("site_id", floor_time("reading_time", HOUR))
    totals = readings.agg(count("*"), approx_count_distinct(site_hour_hash)).first()
    return [total // max(day_count, 1) for total in totals]


def _shift_dates(days: Iterable[str], offsets: range) -> list[str]:
    dates = map(date.fromisoformat, days)
    return sorted({str(day + timedelta(offset)) for day in dates for offset in offsets})
