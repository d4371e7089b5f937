"""Test that incremental refreshes update only the outputs affected by late-arriving readings."""

from datetime import date, datetime
from threading import Lock

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_same_rows, physical_plan, table
from wattmill.catalog import JOBS
from wattmill.plans.consumption import history
from wattmill.sources.lakehouse import Lakehouse
from wattmill.sources.tables import table_path
from wattmill.streaming import intake

MONDAY = datetime(2025, 1, 6)
FLEXIBLE_SITE = {"site_id": "S", "flexible": True, "curtailment_price_eur_mwh": 100.0}


@pytest.fixture
def add(spark, tmp_path, monkeypatch):
    """Append rows to source tables seeded with one flexible site and one high-price hour."""

    def append_rows(table_name, *rows):
        path = table_path(str(tmp_path), table_name)
        table(spark, table_name, rows).coalesce(1).write.parquet(path, mode="append")

    monkeypatch.setattr(intake, "DELIVERIES", 1)
    append_rows("sites", FLEXIBLE_SITE)
    append_rows("market_prices", {"quoted_at": MONDAY, "price_eur_mwh": 300.0})
    for table_name in (
        "maintenance_events",
        "weather_hours",
        "site_readings",
        "landing_lines",
    ):
        append_rows(table_name)
    return append_rows


def make_reading(time_text, consumption_mw):
    return {
        "site_id": "S",
        "time_text": time_text,
        "consumption_mw": consumption_mw,
        "sensor_status": "OK",
    }


def make_battery_line(line_id, soc):
    text = f"2025-01-06 00:15:00,B,S,{soc},2.0,20,1"
    metadata = {"line_id": line_id, "file_name": "battery_readings.csv", "line_no": 2}
    return {**metadata, "line_text": text}


def test_late_battery_and_site_readings_update_hourly_dispatch(spark, tmp_path, add):
    def refresh_dispatch():
        hourly_df = JOBS["battery_dispatch_refresh"](
            spark, str(tmp_path), str(tmp_path / "out")
        )
        return hourly_df.select(
            "avg_soc_pct", "price_signal", "battery_action", "discharge_gain_eur"
        )

    add("landing_lines", make_battery_line(1, 10))
    assert_same_rows(refresh_dispatch(), [(10.0, None, "Charger (SOC bas)", 0.0)])
    add(
        "landing_lines",
        make_battery_line(1, 10),
        make_battery_line(2, 70),
        make_battery_line(3, 70),
    )
    assert_same_rows(refresh_dispatch(), [(50.0, None, "Aucune action", 0.0)])
    add("site_readings", make_reading("2025-01-06 00:45:00", 1.0))
    assert_same_rows(
        refresh_dispatch(), [(50.0, "PRIX_TRES_ELEVE", "Décharger (prix élevé)", 600.0)]
    )


def test_late_reading_rewrites_only_affected_date_partitions(spark, tmp_path, add):
    def refresh_weekly_report(day):
        return JOBS["site_history_refresh"](
            spark, str(tmp_path), str(tmp_path / "out"), week=day
        )

    def get_partition_days(files):
        return {
            int(str(file).partition("partition_day=2025-01-")[2][:2]) for file in files
        }

    add(
        "site_readings",
        *[make_reading(f"2025-01-{day:02} 00:00:00", 0.8) for day in (5, 6, 13, 14)],
    )
    initial_df = refresh_weekly_report(date(2025, 1, 8))
    assert_same_rows(
        initial_df, [("S", MONDAY.date(), 1, 0, 0.8, 0.8, 0.8, 0.3 * 0.8 * 200)]
    )
    assert get_partition_days(initial_df.inputFiles()) == {6}

    files_before = set(tmp_path.glob("out/history/*/*/*.parquet"))
    add("site_readings", make_reading("06/01/2025 00:30:00", 0.0))
    assert_same_rows(
        refresh_weekly_report(date(2025, 1, 12)),
        [("S", MONDAY.date(), 1, 0, 0.4, 0.8, 0.4, 0.0)],
    )
    assert get_partition_days(
        files_before ^ set(tmp_path.glob("out/history/*/*/*.parquet"))
    ) == {6, 13}


def test_large_date_partitions_are_rewritten_without_shuffle(
    spark, tmp_path, add, monkeypatch
):
    def parquet_spy(writer, path, mode=None):
        with explain_lock:
            if "REBALANCE" in physical_plan(writer._df):
                rebalanced_tables.add(path.rpartition("/")[2])
        original_parquet(writer, path, mode)

    def make_daily_readings(day, consumption_mw):
        site_ids = ["S", *map(str, range(spark.sparkContext.defaultParallelism))]
        readings = [
            make_reading(f"2025-01-{day:02} {hour:02}:00:00", consumption_mw)
            for hour in range(4)
        ]
        return [
            {**reading, "site_id": site_id}
            for site_id in site_ids
            for reading in readings
        ]

    rebalanced_tables = set()
    explain_lock = Lock()
    original_parquet = DataFrameWriter.parquet
    data_dir = str(tmp_path)
    output_dir = str(tmp_path / "out")
    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    monkeypatch.setattr("wattmill.sources.lakehouse.SMALL_FILE_ROWS", 1, raising=False)
    for batch in (
        make_daily_readings(6, 1.0) + make_daily_readings(7, 2.0),
        make_daily_readings(6, 1.0) + make_daily_readings(6, 4.0),
    ):
        add("site_readings", *batch)
        JOBS["site_history_refresh"](spark, data_dir, output_dir)
    assert rebalanced_tables == {"received_readings", "daily_by_type"}

    for history_table, job_name in {
        history.CLEAN_READINGS: "site_readings_clean",
        history.ENRICHED_HOURS: "site_hourly_enriched",
        history.DAILY_BY_TYPE: "gold_daily_by_type",
        history.CURTAILMENT: "gold_curtailment",
    }.items():
        assert_same_rows(
            Lakehouse(spark, output_dir).read(history_table),
            JOBS[job_name](spark, data_dir),
        )
