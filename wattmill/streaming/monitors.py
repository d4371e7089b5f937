"""Live dashboards and alerts driven by the ingestion time of the event stream.

Spark's watermark follows device clocks, so one clock that runs ahead would make on-time events
from all other devices look late. These jobs track `ingested_at` instead. State is persisted in
tables between micro-batches and processed with regular distributed queries, so rows from a
high-volume device are spread across tasks like any other data.
"""

from __future__ import annotations

import logging
from abc import abstractmethod
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from wattmill.functions.numeric import settled
from wattmill.functions.rules import map_values
from wattmill.functions.times import MINUTE, floor_time
from wattmill.operators.ordering import last_per_key
from wattmill.operators.projection import explode_failed_checks, union_by_name
from wattmill.plans.telemetry import biogas, wind
from wattmill.plans.telemetry.events import is_device_kind
from wattmill.session import run_concurrently
from wattmill.sources.lakehouse import Lakehouse
from wattmill.streaming.job import StreamJob
from wattmill.streaming.sinks import BATCH_ID, AppendTable, SnapshotTable, write_all

log = logging.getLogger(__name__)

MAX_DELAY = 10 * MINUTE


def is_late(max_delay: timedelta) -> Column:
    """Return a predicate for events ingested more than `max_delay` after their event time."""
    return col("event_time") < col("ingested_at") - max_delay


@dataclass(frozen=True)
class StreamProgress:
    """A stream's latest ingestion time and its counts of late and out-of-order events.

    `late_events` counts events that exceeded the allowed ingestion delay. `overtaken_events` counts
    events that were ingested on time but reached the stream out of order, after much newer ones.
    """

    now_micros: int | None = None
    late_events: int = 0
    overtaken_events: int = 0

    @property
    def now(self) -> Column:
        """Return the latest ingestion time, or null before the first event."""
        return timestamp_micros(lit(self.now_micros).cast("bigint"))


class ProgressTracker:
    """Persist a job's progress per micro-batch so that a retried batch can restore it."""

    def __init__(self, lakehouse: Lakehouse, job_name: str):
        self._table = SnapshotTable(lakehouse, f"audit.{job_name}_progress")
        self._next_batch: int | None = None
        self._latest = StreamProgress()

    def before(self, batch_id: int) -> StreamProgress:
        """Return the progress at the start of a micro-batch, reading the table only on restart."""
        if batch_id != self._next_batch:
            snapshot_df = self._table.read(before=batch_id)
            self._latest = (
                StreamProgress()
                if snapshot_df is None
                else StreamProgress(*snapshot_df.first())
            )
            self._next_batch = batch_id
        return self._latest

    def current(self) -> StreamProgress:
        """Return the progress after the latest stored micro-batch."""
        return self.before(self._table.next_batch_id())

    def advance(
        self, batch_df: DataFrame, batch_id: int, max_delay: timedelta | None
    ) -> StreamProgress:
        """Persist and return the progress after a micro-batch.

        If `max_delay` is None, no events are counted as late or out of order.
        """
        prev_progress = self.before(batch_id)
        latest_micros = unix_micros(greatest(F.max("ingested_at"), prev_progress.now))
        late = out_of_order = lit(False)
        if max_delay is not None:
            late = is_late(max_delay)
            out_of_order = ~late & (col("event_time") < prev_progress.now - max_delay)
        metrics_df = batch_df.agg(
            latest_micros.alias("now_micros"),
            (count_if(late) + prev_progress.late_events).alias("late_events"),
            (count_if(out_of_order) + prev_progress.overtaken_events).alias(
                "overtaken_events"
            ),
        )
        self._latest = StreamProgress(*self._table.write(metrics_df, batch_id).first())
        self._next_batch = batch_id + 1
        return self._latest


class TurbineDashboard(StreamJob):
    """Maintain a health dashboard of all turbines that reported in the last 30 minutes.

    Advancing the window affects every turbine's metrics, so each micro-batch writes a full
    snapshot. This also removes turbines whose events have all expired. Each event is stored once,
    and only batches that still contain a recent event are read.
    """

    name = "turbine_board"
    inputs = ("device_kind", "ingested_at", *wind.HEALTH_READING_COLUMNS)

    def __init__(self, lakehouse: Lakehouse, period: timedelta = wind.HEALTH_PERIOD):
        super().__init__(lakehouse)
        self.period = period
        self.clock = ProgressTracker(lakehouse, self.name)
        self.readings = AppendTable(lakehouse, "silver.turbine_readings")
        self.live_batches = SnapshotTable(lakehouse, f"state.{self.name}")
        self.board = SnapshotTable(lakehouse, f"gold.{self.name}")

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        new_readings_df = batch_df.filter(is_device_kind("wind")).select(
            *wind.HEALTH_READING_COLUMNS
        )
        steps = [
            partial(self.clock.advance, batch_df, batch_id, max_delay=None),
            partial(self.readings.write, new_readings_df, batch_id),
        ]
        progress, _ = run_concurrently(batch_df.sparkSession, steps)
        prev_batches_df = self.live_batches.read(before=batch_id)
        prev_batch_ids = (
            []
            if prev_batches_df is None
            else [prev_id for (prev_id,) in prev_batches_df.collect()]
        )
        readings_df = self.readings.read_batches([*prev_batch_ids, batch_id])
        recent_df = readings_df.filter(col("event_time") > progress.now - self.period)
        live_batches_df = recent_df.select(BATCH_ID).distinct().toDF("live_batch")
        write_all(
            {
                self.board: wind.build_health_dashboard(recent_df),
                self.live_batches: live_batches_df,
            },
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.board.read()


class WatermarkedMonitor(StreamJob):
    """Base class for monitors that emit a result only once no on-time event can change it.

    An event is on time if it is ingested within `max_delay`. Data before the watermark (the latest
    ingestion time minus that delay) is therefore considered complete. Rows beyond the watermark
    are buffered in the `pool` state table for the next micro-batch.

    A source may deliver on-time events out of ingestion order, after the watermark has passed
    them. These events are still processed: results for their `scope` keys are retracted and
    recomputed from the stored history.
    """

    scope: tuple[str, ...]

    def __init__(self, lakehouse: Lakehouse, max_delay: timedelta = MAX_DELAY):
        super().__init__(lakehouse)
        self.max_delay = max_delay
        self.clock = ProgressTracker(lakehouse, self.name)
        self.history = AppendTable(lakehouse, f"silver.{self.name}_evidence")
        self.pool = SnapshotTable(lakehouse, f"state.{self.name}")
        self.reported = AppendTable(lakehouse, f"gold.{self.name}")

    @abstractmethod
    def evidence(self, on_time_df: DataFrame) -> DataFrame:
        """Reduce on-time events to the state rows used to compute results."""

    def pooled(self, state_dfs: list[DataFrame]) -> DataFrame:
        """Merge state rows from multiple micro-batches."""
        return union_by_name(state_dfs)

    @abstractmethod
    def is_complete(self, watermark: Column) -> Column:
        """Return a predicate for state rows whose results are final at `watermark`."""

    @abstractmethod
    def findings_before(
        self, state_df: DataFrame, watermark: Column | None
    ) -> DataFrame:
        """Return the results that are final at `watermark`, or all results if it is None."""

    @abstractmethod
    def still_waiting(self, state_df: DataFrame, watermark: Column) -> DataFrame:
        """Return the state rows still needed to compute results after `watermark`."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        prev_progress = self.clock.before(batch_id)
        on_time_df = batch_df.filter(~is_late(self.max_delay))
        steps = [
            partial(self.clock.advance, batch_df, batch_id, self.max_delay),
            partial(self.history.write, self.evidence(on_time_df), batch_id),
        ]
        progress, incoming_df = run_concurrently(batch_df.sparkSession, steps)
        prev_state_df = self.pool.read(before=batch_id)
        pending_dfs = (
            []
            if prev_state_df is None
            else [self.still_waiting(prev_state_df, self._frontier(prev_progress))]
        )
        if progress.overtaken_events > prev_progress.overtaken_events:
            out_of_order_df = incoming_df.filter(
                self.is_complete(self._frontier(prev_progress))
            )
            pending_dfs = self._reopened(out_of_order_df, *pending_dfs, batch_id)
        state_df = self.pool.write(self.pooled([incoming_df, *pending_dfs]), batch_id)
        self.reported.write(
            self.findings_before(state_df, self._frontier(progress)), batch_id
        )

    def finish(self) -> None:
        """Flush pending results under the next batch ID.

        If the stream resumes, that batch overwrites these provisional results with final ones.
        """
        progress = self.clock.current()
        pending_df = self.still_waiting(self.pool.read(), self._frontier(progress))
        self.reported.write(
            self.findings_before(pending_df, None), self.pool.next_batch_id()
        )
        log.info("%s left out %d late events", self.name, progress.late_events)

    def late_events(self) -> int:
        """Return the number of events dropped for being late."""
        return self.clock.current().late_events

    def result(self) -> DataFrame:
        return self.reported.read()

    def _reopened(
        self, out_of_order_df: DataFrame, pending_df: DataFrame, batch_id: int
    ) -> list[DataFrame]:
        """Retract results for keys with out-of-order rows and restore their state from history."""
        join_keys = list(self.scope)
        retracted_keys_df = self.reported.withdraw(
            out_of_order_df.select(join_keys).distinct(), batch_id
        )
        restored_df = self.history.read(before=batch_id).join(
            retracted_keys_df, join_keys, "left_semi"
        )
        return [pending_df.join(retracted_keys_df, join_keys, "left_anti"), restored_df]

    def _frontier(self, progress: StreamProgress) -> Column:
        return progress.now - self.max_delay


class PhDrops(WatermarkedMonitor):
    """Detect sudden pH drops between a digester's consecutive on-time readings."""

    name = "ph_drops"
    scope = ("device_id",)
    inputs = ("device_kind", "ingested_at", *biogas.PH_READING_COLUMNS)

    def transform(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(is_device_kind("biogas"))

    def evidence(self, on_time_df: DataFrame) -> DataFrame:
        return on_time_df.select(*biogas.PH_READING_COLUMNS)

    def is_complete(self, watermark: Column) -> Column:
        return col("event_time") < watermark

    def findings_before(
        self, state_df: DataFrame, watermark: Column | None
    ) -> DataFrame:
        complete_df = (
            state_df
            if watermark is None
            else state_df.filter(self.is_complete(watermark))
        )
        return biogas.detect_ph_drops(complete_df)

    def still_waiting(self, state_df: DataFrame, watermark: Column) -> DataFrame:
        is_complete = self.is_complete(watermark)
        latest_complete_df = last_per_key(
            state_df.filter(is_complete), ["device_id"], ["event_time", "event_id"]
        )
        return state_df.filter(~is_complete).unionByName(latest_complete_df)


@dataclass(frozen=True)
class AlertRule:
    """A threshold on the `max`, `sum` or `mean` of a measure, grouped by `subject` and window."""

    name: str
    device_kind: str
    subject: str
    interval: timedelta
    statistic: str
    measure: str
    above: float | None = None
    below: float | None = None


ALERT_RULES = (
    AlertRule(
        name="turbine_overheat",
        device_kind="wind",
        subject="device_id",
        interval=MINUTE,
        statistic="max",
        measure="generator_temp_c",
        above=wind.CRITICAL_TEMP_C,
    ),
    AlertRule(
        name="solar_low_power",
        device_kind="solar",
        subject="plant_name",
        interval=2 * MINUTE,
        statistic="sum",
        measure="power_kw",
        below=1000,
    ),
    AlertRule(
        name="digester_low_ph",
        device_kind="biogas",
        subject="device_id",
        interval=2 * MINUTE,
        statistic="mean",
        measure="ph",
        below=biogas.MIN_PH,
    ),
)


class ThresholdAlerts(WatermarkedMonitor):
    """Emit one alert for each closed window in which a subject breaches a rule's threshold."""

    name = "threshold_alerts"
    scope = ("rule_name", "subject", "window_start")

    def __init__(
        self,
        lakehouse: Lakehouse,
        rules: tuple[AlertRule, ...] = ALERT_RULES,
        max_delay: timedelta = MAX_DELAY,
    ):
        super().__init__(lakehouse, max_delay)
        self.rules = rules
        rule_cols = [
            column for rule in rules for column in (rule.subject, rule.measure)
        ]
        self.inputs = tuple(
            dict.fromkeys(["device_kind", "event_time", "ingested_at", *rule_cols])
        )

    def evidence(self, on_time_df: DataFrame) -> DataFrame:
        samples_df = explode_failed_checks(
            on_time_df, "rule_name", {r.name: self._sample(r) for r in self.rules}
        )
        return self.pooled([samples_df])

    def pooled(self, state_dfs: list[DataFrame]) -> DataFrame:
        return (
            union_by_name(state_dfs)
            .groupBy(*self.scope, "window_end")
            .agg(
                F.sum("sum").alias("sum"),
                F.sum("n").alias("n"),
                F.max("max").alias("max"),
            )
        )

    def is_complete(self, watermark: Column) -> Column:
        return col("window_end") <= watermark

    def findings_before(
        self, state_df: DataFrame, watermark: Column | None
    ) -> DataFrame:
        complete_df = (
            state_df
            if watermark is None
            else state_df.filter(self.is_complete(watermark))
        )
        statistics = {
            "max": col("max"),
            "sum": col("sum"),
            "mean": col("sum") / col("n"),
        }
        measured_value = map_values(
            "rule_name", {r.name: statistics[r.statistic] for r in self.rules}
        )
        value = settled(measured_value)
        breach_conditions = {
            r.name: (value > r.above) | (value < r.below) for r in self.rules
        }
        return complete_df.filter(map_values("rule_name", breach_conditions)).select(
            "rule_name",
            "subject",
            "window_start",
            measured_value.alias("measured_value"),
        )

    def still_waiting(self, state_df: DataFrame, watermark: Column) -> DataFrame:
        return state_df.filter(~self.is_complete(watermark))

    @staticmethod
    def _sample(rule: AlertRule) -> tuple[Column, dict[str, Column]]:
        """Return a rule's event filter and each event's grouping keys and partial aggregates."""
        subject = col(rule.subject)
        value = col(rule.measure)
        window_start = floor_time("event_time", rule.interval)
        rule_applies = (
            is_device_kind(rule.device_kind) & subject.isNotNull() & value.isNotNull()
        )
        group_keys = {
            "subject": subject,
            "window_start": window_start,
            "window_end": window_start + rule.interval,
        }
        return rule_applies, {**group_keys, "sum": value, "n": lit(1), "max": value}
