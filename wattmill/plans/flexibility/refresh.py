"""Incremental refresh of the demand response tables from micro-batches of readings."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wattmill.functions.times import HOUR, floor_time
from wattmill.operators.projection import union_by_name
from wattmill.operators.repeats import deduplicate_and_flag_new, filter_new_rows
from wattmill.plans.consumption import cleaning, hourly
from wattmill.plans.flexibility import response
from wattmill.plans.market import MarketRules
from wattmill.session import materialize, run_concurrently
from wattmill.sources.lakehouse import (
    PARTITION_DAY,
    Lakehouse,
    list_partition_days,
    with_partition_day,
)
from wattmill.streaming.job import StreamJob
from wattmill.streaming.sinks import SnapshotTable, UpsertTable

_SITE_HOUR_KEY = list(hourly.SITE_HOUR_KEY)
_BATTERY_READING_COLUMNS = ("line_id", "read_at", "battery_id", "soc_pct", "power_mw")


class DemandResponseRefresh(StreamJob):
    """Incrementally maintain site recommendations and alerts over all readings received.

    Site hours affected by a micro-batch are recomputed from all their readings, scanning only
    the relevant day partitions. Redelivered readings are deduplicated. Prices and reference
    tables are reloaded for each micro-batch, since they also receive updates.
    """

    name = "demand_response_refresh"
    subject = "demand_response"
    inputs = cleaning.RAW_COLUMNS

    def __init__(
        self,
        lakehouse: Lakehouse,
        read_context: Callable[[], response.SiteContext],
        rules: MarketRules = MarketRules(),
    ):
        super().__init__(lakehouse)
        self.read_context = read_context
        self.rules = rules
        self.touched = SnapshotTable(lakehouse, f"state.{self.name}")
        self.advice = UpsertTable(
            lakehouse, f"gold.live_{self.subject}", _SITE_HOUR_KEY, "hour_start"
        )
        self.alerts = SnapshotTable(lakehouse, f"gold.{self.subject}_alerts")

    def store(self, batch: DataFrame, batch_id: int) -> None:
        readings = _extract_site_readings(batch)
        self._revise_sites(readings, *self._touched_by([readings], batch_id), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _touched_by(
        self, incoming_dfs: list[DataFrame], batch_id: int
    ) -> tuple[DataFrame, list[str]]:
        """Save the site hours affected by the batch and return them with their partition days."""
        site_hours = union_by_name(
            [df.select(*_SITE_HOUR_KEY, PARTITION_DAY) for df in incoming_dfs]
        ).distinct()
        affected_hours = self.touched.write(site_hours, batch_id)
        return affected_hours, list_partition_days(affected_hours)

    def _with_earlier(
        self,
        incoming: DataFrame,
        table: str,
        affected_hours: DataFrame,
        partition_days: list[str],
    ) -> DataFrame:
        """Deduplicate incoming and stored rows of the affected hours; `is_new` flags those not in `table`."""
        existing = self.lakehouse.read_days(table, partition_days, like=incoming)
        return materialize(
            deduplicate_and_flag_new(
                incoming, existing.join(affected_hours, _SITE_HOUR_KEY, "left_semi")
            )
        )

    def _revise_sites(
        self,
        incoming: DataFrame,
        affected_hours: DataFrame,
        partition_days: list[str],
        batch_id: int,
    ) -> DataFrame:
        """Upsert and return the recommendations for the affected site hours, and refresh their alerts."""
        readings_table = f"silver.{self.subject}_readings"
        readings = self._with_earlier(
            incoming, readings_table, affected_hours, partition_days
        )
        recommendations = response.recommend_site_actions(
            hourly.aggregate_site_hours(readings), self.read_context(), self.rules
        )
        writes = [
            partial(self.advice.write, recommendations, batch_id),
            partial(self.lakehouse.append, readings_table, filter_new_rows(readings)),
        ]
        upserted, _ = run_concurrently(incoming.sparkSession, writes)

        alerts = response.site_alerts(upserted)
        previous_alerts = self.alerts.read(before=batch_id)
        if previous_alerts is not None:
            alerts = alerts.unionByName(
                previous_alerts.join(upserted, _SITE_HOUR_KEY, "left_anti")
            )
        self.alerts.write(alerts, batch_id)
        return upserted


class BatteryDispatchRefresh(DemandResponseRefresh):
    """Refresh site recommendations, alerts and battery recommendations from one combined stream.

    A battery gets its price from the matching site hour, so a site or battery reading triggers a
    recompute of that hour for both. Battery rows redelivered with the same `line_id` are deduplicated.
    """

    name = "battery_dispatch_refresh"
    subject = "dispatch"
    inputs = (*cleaning.RAW_COLUMNS, *_BATTERY_READING_COLUMNS)

    def __init__(
        self,
        lakehouse: Lakehouse,
        read_context: Callable[[], response.SiteContext],
        rules: MarketRules = MarketRules(),
    ):
        super().__init__(lakehouse, read_context, rules)
        table = "gold.live_battery_dispatch"
        self.batteries = UpsertTable(
            lakehouse, table, response.BATTERY_HOUR_KEY, "hour_start"
        )

    def store(self, batch: DataFrame, batch_id: int) -> None:
        is_battery_reading = col("line_id").isNotNull()
        site_readings = _extract_site_readings(batch.filter(~is_battery_reading))
        valid_battery_rows = response.drop_null_battery_keys(
            batch.filter(is_battery_reading).select(
                "site_id", *_BATTERY_READING_COLUMNS
            )
        )
        battery_readings = _with_hour_and_partition_day(valid_battery_rows, "read_at")
        affected_hours, partition_days = self._touched_by(
            [site_readings, battery_readings], batch_id
        )

        readings_table = "silver.dispatch_battery_lines"
        tasks = [
            partial(
                self._revise_sites,
                site_readings,
                affected_hours,
                partition_days,
                batch_id,
            ),
            partial(
                self._with_earlier,
                battery_readings,
                readings_table,
                affected_hours,
                partition_days,
            ),
        ]
        site_hours, merged_readings = run_concurrently(batch.sparkSession, tasks)
        recommendations = response.recommend_battery_actions(
            merged_readings, site_hours, self.rules
        )
        writes = [
            partial(self.batteries.write, recommendations, batch_id),
            partial(
                self.lakehouse.append, readings_table, filter_new_rows(merged_readings)
            ),
        ]
        run_concurrently(batch.sparkSession, writes)

    def result(self) -> DataFrame:
        return self.batteries.read()


def _extract_site_readings(batch: DataFrame) -> DataFrame:
    valid_readings = cleaning.filter_valid_readings(
        response.filter_trusted_readings(batch.select(*cleaning.RAW_COLUMNS))
    )
    return _with_hour_and_partition_day(valid_readings, "reading_time")


def _with_hour_and_partition_day(df: DataFrame, time_col: str) -> DataFrame:
    return with_partition_day(
        df.withColumn("hour_start", floor_time(time_col, HOUR)), time_col
    )
