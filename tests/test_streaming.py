"""Streaming jobs produce the same tables regardless of batch boundaries and restarts."""

import shutil
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime
from functools import partial

import pytest
from pyspark.sql.functions import col, lit, struct, to_json

from tests.rough_data import write_parts
from tests.support import assert_matches_spec, assert_same_rows, table
from wattmill.catalog import JOBS
from wattmill.functions.times import DAY, MINUTE
from wattmill.plans.consumption.history import SiteHistory
from wattmill.plans.flexibility.refresh import (
    BatteryDispatchRefresh,
    DemandResponseRefresh,
)
from wattmill.plans.flexibility.response import SiteContext
from wattmill.plans.landing.folders import FolderIngest
from wattmill.plans.telemetry import fleet
from wattmill.sources.lakehouse import Lakehouse
from wattmill.sources.messages import FORMATS
from wattmill.sources.tables import read_table, table_path, stream_table
from wattmill.specs import has_spec
from wattmill.streaming import aggregates, ingest, intake, monitors
from wattmill.streaming.intake import replay
from wattmill.streaming.sinks import (
    GRACE_BATCHES,
    AppendTable,
    SnapshotTable,
    UpsertTable,
    read_stream_table,
)

NOON = datetime(2025, 3, 18, 12)
ZONED_MICROS = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
JOB_CLASSES = {
    "stream_hub_ingest": ingest.HubIngest,
    "stream_dual_path_reconcile": ingest.DualPathIngest,
    "stream_reading_dedup": ingest.DeduplicatedReadings,
    "stream_plant_production": aggregates.PlantProduction,
    "stream_turbine_health_sliding": aggregates.SlidingTurbineHealth,
    "stream_device_utilisation": aggregates.DeviceUtilisation,
    "stream_turbine_health_latest": monitors.TurbineDashboard,
    "stream_ph_drops": monitors.PhDrops,
    "stream_threshold_alerts": monitors.ThresholdAlerts,
    "demand_response_refresh": DemandResponseRefresh,
    "battery_dispatch_refresh": BatteryDispatchRefresh,
    "site_history_refresh": SiteHistory,
    "landing_folder_ingest": FolderIngest,
}
ARRIVAL_ORDER_JOBS = ["stream_ph_drops", "stream_threshold_alerts"]
STREAMING_JOBS = [name for name in JOB_CLASSES if name != "landing_folder_ingest"]


@pytest.fixture
def deliver(spark, tmp_path):
    """Feed one micro-batch to a job, resuming from its checkpoint."""

    def run_batch(job, rows, source="device_events"):
        input_dir = str(tmp_path / "inbox")
        table(spark, source, rows).coalesce(1).write.parquet(input_dir, mode="append")
        job.start(stream_table(spark, input_dir, source)).awaitTermination()
        return job.result()

    return run_batch


def event(kind, device, at, received=None, event_id=0, **measures):
    """Build an event; `at` (event time) and `received` (ingest time) are minutes after noon."""
    return {
        "event_id": event_id,
        "device_kind": kind,
        "device_id": device,
        "event_time": NOON + at * MINUTE,
        "ingested_at": NOON + (at if received is None else received) * MINUTE,
        **measures,
    }


@pytest.mark.parametrize("first_files", [1, 2, 3])
@pytest.mark.parametrize(
    "name", [*STREAMING_JOBS, "stream_active_devices", "plant_supervision_run"]
)
def test_incremental_run_processes_new_files(
    side_by_side, rough_sample, tmp_path, name, first_files
):
    def check(spark, name, first_files):
        output_dir = tmp_path / f"{name}-{first_files}"
        data_dir = f"{output_dir}-input"
        for new_parts in (range(first_files), range(first_files, 4)):
            write_parts(rough_sample, data_dir, new_parts, out_of=4)
            result = JOBS[name](spark, data_dir, str(output_dir))
        if has_spec(name):
            assert_matches_spec(result, rough_sample, name)
        else:
            assert_same_rows(result, JOBS[name](spark, rough_sample))
        assert not list(output_dir.glob("intake/**/*.parquet"))

    side_by_side(check)


def run_live_stream(spark, name, data_dir, on_caught_up):
    """Run a job on a live source, call `on_caught_up` once it has caught up, then stop it."""
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(JOBS[name], spark, data_dir, every="1 second")
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        for query in spark.streams.active:
            try:
                query.processAllAvailable()
                on_caught_up()
                query.processAllAvailable()
            finally:
                query.stop()
    return future.result()


def test_live_stream_processes_new_files_until_stopped(spark, small_sample, tmp_path):
    name = "stream_plant_production"
    data_dir = str(tmp_path)
    write_parts(small_sample, data_dir, [0], out_of=2)
    result = run_live_stream(
        spark, name, data_dir, lambda: write_parts(small_sample, data_dir, [1], 2)
    )
    assert_matches_spec(result, small_sample, name)


def test_running_refresh_picks_up_new_prices(spark, tmp_path):
    def append_rows(name, rows):
        path = table_path(str(tmp_path), name)
        table(spark, name, rows).coalesce(1).write.parquet(path, mode="append")

    def add_expensive_hour(hour):
        append_rows("market_prices", [{"quoted_at": hour, "price_eur_mwh": 250.0}])
        reading = {"site_id": "S", "consumption_mw": 1.0, "sensor_status": "OK"}
        append_rows("site_readings", [{**reading, "time_text": hour.isoformat()}])

    for name in ("maintenance_events", "weather_hours", "sites"):
        append_rows(name, [])
    add_expensive_hour(NOON)
    add_next_hour = partial(add_expensive_hour, NOON + 60 * MINUTE)
    alerts = run_live_stream(
        spark, "demand_response_refresh", str(tmp_path), add_next_hour
    )
    assert [alert.price_signal for alert in alerts.collect()] == ["PRIX_ELEVE"] * 2


def test_rejects_moved_or_rewritten_source(spark, small_sample, rough_sample, tmp_path):
    run = partial(
        JOBS["stream_plant_production"], spark, output_dir=str(tmp_path / "out")
    )
    shutil.copyfile(
        table_path(small_sample, "device_events"), tmp_path / "device_events.parquet"
    )
    run(str(tmp_path))
    shutil.copyfile(
        table_path(rough_sample, "device_events"), tmp_path / "device_events.parquet"
    )
    for data_dir in (small_sample, str(tmp_path)):
        with pytest.raises(ValueError, match="moved or rewritten"):
            run(data_dir)


def test_job_can_start_with_empty_source(spark, small_sample, tmp_path):
    name = "stream_threshold_alerts"
    data_dir = str(tmp_path)
    run = partial(JOBS[name], spark, data_dir, str(tmp_path / "out"))
    write_parts(small_sample, data_dir, [], out_of=1)
    assert run().isEmpty()
    write_parts(small_sample, data_dir, [0], out_of=1)
    assert_matches_spec(run(), small_sample, name)


def test_dashboards_from_hub_messages_match_batch_results(
    spark, rough_sample, tmp_path, lakehouse
):
    events = read_table(spark, rough_sample, "device_events").filter("device_id <> ''")
    events = events.filter(col("device_kind").isin(*FORMATS))
    for kind, fmt in FORMATS.items():
        message = struct(
            *[col(name).alias(field) for field, name in fmt.column_names.items()]
        )
        events.filter(col("device_kind") == kind).select(
            col("event_id").alias("line_id"),
            lit(f"{kind}.jsonl").alias("file_name"),
            col("ingested_at").alias("landed_at"),
            to_json(message, {"timestampFormat": ZONED_MICROS}).alias("line_text"),
        ).write.parquet(table_path(str(tmp_path), "landing_lines"), mode="append")

    overview = JOBS["plant_supervision_run"](
        spark, str(tmp_path), lakehouse.root.location
    )
    expected = Counter()
    for kind, build_dashboard in fleet.DASHBOARDS.items():
        devices = build_dashboard(events).collect()
        assert_same_rows(lakehouse.read(f"gold.{kind}_board"), devices)
        expected.update((kind, device.health_status) for device in devices)
    assert_same_rows(
        overview.drop("power_kw"), [(*key, n) for key, n in expected.items()]
    )


def test_ph_drop_is_emitted_only_after_allowed_lateness(lakehouse, deliver):
    job = monitors.PhDrops(lakehouse)
    reading = partial(event, "biogas", "D")
    assert deliver(job, [reading(0, ph=7.2), reading(2, ph=6.7)]).isEmpty()

    delayed = reading(1, received=11, ph=6.95)
    too_late = reading(0.5, received=11, ph=9.0)
    future_dated = event("biogas", "other", 600, received=11, ph=7.0)
    assert deliver(job, [delayed, too_late, future_dated]).isEmpty()
    assert deliver(job, [reading(40, ph=6.0)]).isEmpty()

    drops = deliver(job, [reading(60, ph=5.0)])
    assert_same_rows(drops.select("previous_ph", "ph"), [(6.7, 6.0)])
    job.finish()
    assert_same_rows(job.result().select("previous_ph", "ph"), [(6.7, 6.0), (6.0, 5.0)])
    assert job.late_events() == 1

    resumed = deliver(job, [reading(59, received=61, ph=5.1), reading(90, ph=5.0)])
    assert_same_rows(resumed.select("previous_ph", "ph"), [(6.7, 6.0), (6.0, 5.1)])


def test_incomplete_window_emits_no_alert(lakehouse, deliver):
    job = monitors.ThresholdAlerts(lakehouse)

    def reading(plant, at, received=None):
        return event("solar", "I", at, received, plant_name=plant, power_kw=600.0)

    assert deliver(
        job, [reading("sound", 0), reading("weak", 0), reading(None, 0)]
    ).isEmpty()
    assert deliver(job, [reading("sound", 1.5, received=11.5)]).isEmpty()
    alerts = deliver(job, [reading("weak", 1.5, received=12)])
    assert_same_rows(alerts, [("solar_low_power", "weak", NOON, 600.0)])
    assert job.late_events() == 1


def test_out_of_order_reading_retracts_invalidated_ph_drop(lakehouse, deliver):
    job = monitors.PhDrops(lakehouse)
    reading = partial(event, "biogas", "D")
    first_batch = [
        reading(0, ph=7.2),
        reading(2, ph=6.7),
        reading(4, ph=6.0),
        reading(60, ph=6.0),
    ]
    assert deliver(job, first_batch).count() == 2
    assert_same_rows(
        deliver(job, [reading(1, ph=6.95)]).select("previous_ph", "ph"), [(6.7, 6.0)]
    )
    assert job.late_events() == 0


def test_dashboard_stores_events_once_and_reads_only_recent_batches(lakehouse, deliver):
    job = monitors.TurbineDashboard(lakehouse)
    for batch_id in range(5):
        dashboard = deliver(
            job, [event("wind", "T", 20 * batch_id + n) for n in range(3)]
        )
        assert job.readings.read_batches([batch_id]).count() == 3
        assert dashboard.first().event_count == 3 * job.live_batches.read().count() <= 6


def test_dedup_candidates_do_not_grow_with_history(spark, lakehouse):
    job = ingest.DeduplicatedReadings(lakehouse)
    for batch_id in range(4):
        minutes = [0, *range(25 * batch_id + 1, 25 * batch_id + 26)]
        timestamps = [(NOON + minute * MINUTE).isoformat() for minute in minutes]
        rows = [
            {"site_id": "S", "consumption_mw": 1.0, "time_text": text}
            for text in timestamps
        ]
        batch_df = job.transform(table(spark, "site_readings", rows).coalesce(1))
        assert job.possible_repeats(batch_df).count() == min(batch_id, 1)
        job.store(batch_df, batch_id)
    assert job.result().count() == 101


def test_window_state_uses_rocksdb_state_store(lakehouse, deliver, tmp_path):
    deliver(aggregates.PlantProduction(lakehouse), [event("wind", "T", 0)])
    assert "RocksDB" in (tmp_path / "streams/plant_production/offsets/0").read_text()


def test_dashboard_evicts_stale_turbines_when_any_device_advances_time(
    lakehouse, deliver
):
    job = monitors.TurbineDashboard(lakehouse)
    turbine_events = [
        event("wind", "silent", 0, generator_temp_c=float("nan")),
        event("wind", "cooled", 0, generator_temp_c=99.0),
        event("wind", "cooled", 5, generator_temp_c=60.0),
    ]
    dashboard = deliver(job, turbine_events).select("device_id", "health_status")
    assert_same_rows(dashboard, [("silent", "NORMAL"), ("cooled", "CRITIQUE")])
    dashboard = deliver(job, [event("solar", "I", 30)]).select(
        "device_id", "health_status"
    )
    assert_same_rows(dashboard, [("cooled", "NORMAL")])


@pytest.mark.parametrize(("horizon", "events_at_noon"), [(None, 2), ("1 hour", 1)])
def test_late_events_update_window_within_watermark(
    lakehouse, deliver, horizon, events_at_noon
):
    job = aggregates.PlantProduction(lakehouse, horizon)
    for minutes in (0, 300, 301, 1):
        windows = deliver(job, [event("wind", "T", minutes)])
    assert (
        windows.filter(col("window_start") == NOON).first().event_count
        == events_at_noon
    )


def test_approx_device_count_is_accurate_and_ignores_duplicates(spark):
    def estimate(num_messages):
        events = spark.range(num_messages).select(
            lit("solar").alias("device_kind"),
            (col("id") % 100_000).cast("string").alias("device_id"),
            lit(NOON).alias("event_time"),
            "id",
        )
        job = aggregates.ActiveDevices(Lakehouse(spark))
        replay(events, job, deliveries=3, name="fleet")
        return job.result().first().active_devices

    assert estimate(100_000) == estimate(250_000) == pytest.approx(100_000, rel=0.03)


def test_refresh_retracts_alert_and_deduplicates_readings(spark, lakehouse, deliver):
    unused = [
        table(spark, n, [])
        for n in ("market_prices", "maintenance_events", "weather_hours")
    ]
    sites = table(spark, "sites", [{"site_id": "S", "baseline_mw": 1.0}])
    job = DemandResponseRefresh(lakehouse, lambda: SiteContext(*unused, sites))
    base_reading = {"site_id": "S", "sensor_status": "OK"}
    high = {**base_reading, "time_text": "2025-01-03 08:00:00", "consumption_mw": 2.0}
    low = {**base_reading, "time_text": "03/01/2025 08:30:00", "consumption_mw": 0.4}

    assert deliver(job, [high], "site_readings").first().measurements == 1
    assert deliver(job, [high, high], "site_readings").first().measurements == 1
    assert deliver(job, [low, high], "site_readings").isEmpty()
    assert_same_rows(job.advice.read().select("avg_mw", "measurements"), [(1.2, 2)])


def test_upsert_keeps_latest_row_across_compactions_and_retries(spark, lakehouse):
    sink = UpsertTable(lakehouse, "gold.levels", ["key"], full_every=3)
    expected = {}
    batches = [
        {"a": 1, None: 1},
        {"b": 2},
        {"a": None},
        {None: 4},
        {},
        {"c": 6},
        {"a": 7},
    ]
    for batch_id, changes in enumerate(batches):
        expected |= changes
        for _ in range(2):
            sink.write(
                spark.createDataFrame(changes.items(), "key string, level int"),
                batch_id,
            )
        assert_same_rows(sink.read(), expected.items())


def test_compaction_rewrites_only_changed_days(spark, lakehouse):
    sink = UpsertTable(lakehouse, "gold.levels", ["at"], "at", full_every=2)
    expected = {}
    for batch_id, day in enumerate([0, 1, 2, 3, 4, 0.25, 6, 1]):
        changes = {NOON + day * DAY: batch_id}
        batch_df = spark.createDataFrame(
            changes.items(), "at timestamp, level int"
        ).coalesce(1)
        expected |= changes
        for _ in range(1 + (batch_id == 6)):
            assert sink.write(batch_df, batch_id).count() <= 3
    assert_same_rows(read_stream_table(lakehouse, "gold.levels"), expected.items())


@pytest.mark.parametrize(
    "kind", [SnapshotTable, partial(UpsertTable, keys=["key"], full_every=2)]
)
def test_sink_expires_old_versions_and_can_read_previous_batch(spark, tmp_path, kind):
    sink = kind(Lakehouse(spark, str(tmp_path)), "gold.levels")
    num_batches = 2 * GRACE_BATCHES
    for batch_id in range(num_batches):
        sink.write(
            spark.range(1).selectExpr("id AS key", f"{batch_id} AS level"), batch_id
        )
    assert len(list((tmp_path / "gold/levels").iterdir())) <= GRACE_BATCHES + 2
    assert sink.next_batch_id() == num_batches
    assert_same_rows(sink.read(), [(0, num_batches - 1)])
    assert_same_rows(sink.read(before=num_batches - 1), [(0, num_batches - 2)])


def test_read_skips_uncommitted_batch(spark, lakehouse, tmp_path):
    sink = AppendTable(lakehouse, "bronze.ids")
    assert sink.read() is None
    sink.write(spark.range(2), 0)
    sink.write(spark.range(2, 4), 1)
    (tmp_path / "bronze/ids/batch_id=1/_SUCCESS").unlink()
    assert_same_rows(AppendTable(lakehouse, "bronze.ids").read(), [(0,), (1,)])


def test_writer_compacts_full_blocks_and_deletes_only_its_own_batches(
    spark, lakehouse, tmp_path
):
    def make_batch(batch_id):
        return spark.range(batch_id, batch_id + 1, numPartitions=1)

    AppendTable(lakehouse, "bronze.ids").write(make_batch(0), 0)
    sink = AppendTable(lakehouse, "bronze.ids")
    expected = [(0,)]
    for batch_id in (1, 99, 100, 150, 200):
        for _ in range(1 + (batch_id == 100)):
            sink.write(make_batch(batch_id), batch_id)
        expected.append((batch_id,))
        assert_same_rows(sink.read(), expected)

    folders = {folder.name for folder in (tmp_path / "bronze/ids").iterdir()}
    assert folders == {
        "block=0",
        "block=1",
        *(f"batch_id={n}" for n in (0, 100, 150, 200)),
    }
    result = read_stream_table(lakehouse, "bronze.ids")
    assert_same_rows(result, expected)
    assert len(result.inputFiles()) == 3
    assert_same_rows(sink.read(before=99), [(0,), (1,)])
    assert_same_rows(sink.read_batches([1, 150, 200]), [(1, 1), (150, 150), (200, 200)])
    assert sink.next_batch_id() == 201


def test_interrupted_compaction_is_ignored_and_retried(spark, lakehouse, tmp_path):
    sink = AppendTable(lakehouse, "bronze.ids")
    marker = tmp_path / "bronze/ids/block=0/_SUCCESS"
    sink.write(spark.range(2), 0)
    spark.range(7, 9).write.parquet(str(marker.parent))
    marker.unlink()
    assert_same_rows(sink.read(), [(0,), (1,)])
    AppendTable(lakehouse, "bronze.ids").write(spark.range(2, 3), 100)
    assert marker.exists()
    assert_same_rows(sink.read(), [(0,), (1,), (2,)])
