"""Tests for multi-stage pipelines and for individual jobs' tables, views and validation checks."""

import shutil

import pytest

from tests.support import assert_matches_spec, assert_same_rows
from wattmill.catalog import JOBS
from wattmill.plans.consumption import study as consumption
from wattmill.plans.grid import study as grid
from wattmill.plans.landing.monitoring import ACTIVE_SENSOR_READINGS, ACTIVE_SENSORS
from wattmill.sources.csv_tables import write_csv
from wattmill.sources.tables import read_table, table_path


def test_consumption_pipeline_from_csv_resumes_after_any_stage(
    spark, rough_sample, tmp_path
):
    data_dir = str(tmp_path / "in")
    output_dir = str(tmp_path / "out")
    for name in consumption.SOURCES:
        write_csv(read_table(spark, rough_sample, name), f"{data_dir}/{name}.csv")
    full_run = consumption.ConsumptionPipeline(spark, data_dir)
    expected_summary = full_run.run().collect()

    for stage in ("bronze", "silver", "silver", "forecast", "gold"):
        getattr(consumption.ConsumptionPipeline(spark, data_dir, output_dir), stage)()
    resumed_run = consumption.ConsumptionPipeline(spark, "no longer there", output_dir)
    assert_same_rows(resumed_run.run(start_at="gold"), expected_summary)

    row_counts = dict(
        resumed_run.lakehouse.read("audit.consumption_row_counts").collect()
    )
    for name in resumed_run.tables:
        stored_rows = resumed_run.lakehouse.read(name).collect()
        assert_same_rows(stored_rows, full_run.lakehouse.read(name))
        assert row_counts[name] == len(stored_rows)


def test_consumption_pipeline_tables_match_sql_specs(spark, small_sample):
    pipeline = consumption.ConsumptionPipeline(spark, small_sample)
    pipeline.run()
    for name in pipeline.tables:
        layer, table = name.split(".")
        if layer != "bronze":
            spec = f"gold_{table}" if layer == "gold" else table
            assert_matches_spec(pipeline.lakehouse.read(name), small_sample, spec)


@pytest.mark.parametrize(
    ("name", "count"), [("site_medallion_run", 16), ("grid_loss_study_run", 8)]
)
def test_reports_from_stored_tables_match_reports_from_sources(
    spark, rough_sample, lakehouse, name, count
):
    root = lakehouse.root.location
    row_counts = JOBS[name](spark, rough_sample, root, stop_after="bronze")
    assert [row.table_name.partition(".")[0] for row in row_counts.collect()] == [
        "bronze"
    ] * 5
    JOBS[name](spark, "no longer there", root, start_at="silver")
    assert not lakehouse.folder("reports").exists()
    JOBS[name](spark, "no longer there", root, start_at="reports")

    reports = lakehouse.folder("reports").names()
    assert len(reports) == count
    for report in reports:
        assert_same_rows(
            lakehouse.read(f"reports.{report}"), JOBS[report](spark, rough_sample)
        )


def test_grid_pipeline_is_idempotent(spark, sample, tmp_path):
    first_run = grid.GridLossPipeline(spark, sample, str(tmp_path))
    first_run.run()
    expected = {
        name: first_run.lakehouse.read(name).collect() for name in first_run.tables
    }
    second_run = grid.GridLossPipeline(spark, "no longer there", str(tmp_path))
    second_run.run(start_at="silver")
    for name, rows in expected.items():
        assert_same_rows(second_run.lakehouse.read(name), rows)
    critical_count = sum(row.risk_level == "CRITIQUE" for row in expected[grid.LOSSES])
    findings = second_run.lakehouse.read("audit.grid_loss_findings")
    assert_same_rows(findings, [(len(expected[grid.SUSPECTS]), critical_count)])


def test_city_pipeline_resumes_after_any_stage_and_audits_row_counts(
    spark, rough_sample, lakehouse
):
    name = "city_monitoring_run"
    root = lakehouse.root.location
    JOBS[name](spark, rough_sample, root, stop_after="bronze")
    JOBS[name](spark, "no longer there", root, start_at="silver", stop_after="silver")
    alerts = JOBS[name](spark, "no longer there", root, start_at="gold")
    assert_matches_spec(alerts, rough_sample, name)
    for report in (
        "sensor_threshold_breaches",
        "sensor_network_kpis",
        "incident_backlog",
    ):
        assert_matches_spec(lakehouse.read(f"gold.{report}"), rough_sample, report)
    row_counts = dict(lakehouse.read("audit.city_row_counts").collect())
    assert len(row_counts) == 11 and row_counts["quarantine.city_lines"] > 0
    assert lakehouse.folder(ACTIVE_SENSOR_READINGS).names("partition_day=2025")


def test_pipeline_rejects_invalid_stages_and_missing_inputs(spark, small_sample):
    with pytest.raises(ValueError, match="Unknown stage"):
        grid.GridLossPipeline(spark, small_sample).run(start_at="platinum")
    with pytest.raises(ValueError, match="comes before"):
        grid.GridLossPipeline(spark, small_sample).run(
            start_at="gold", stop_after="silver"
        )
    with pytest.raises(FileNotFoundError, match="silver"):
        grid.GridLossPipeline(spark, small_sample).run(start_at="gold")


def test_enrichment_fails_on_duplicate_sites(spark, small_sample, tmp_path):
    for name in set(consumption.SOURCES) - {"sites"}:
        shutil.copy(table_path(small_sample, name), tmp_path)
    sites = read_table(spark, small_sample, "sites")
    sites.union(sites).write.parquet(table_path(str(tmp_path), "sites"))
    with pytest.raises(ValueError, match="changed the row count"):
        JOBS["site_hourly_enriched"](spark, str(tmp_path))


@pytest.mark.parametrize(
    "name",
    [
        "site_bronze_load",
        "landing_csv_load",
        "carbon_emissions_detail",
        "sector_demand_coverage",
        "demand_response_hourly",
        "battery_dispatch_hourly",
    ],
)
def test_job_is_idempotent(spark, rough_sample, tmp_path, name):
    JOBS[name](spark, rough_sample, str(tmp_path))
    assert_matches_spec(
        JOBS[name](spark, rough_sample, str(tmp_path)), rough_sample, name
    )


def test_readings_are_kept_when_no_sensor_is_active(
    spark, small_sample, empty_sample, lakehouse
):
    job = JOBS["active_sensor_readings"]
    root = lakehouse.root.location
    readings = job(spark, small_sample, root).collect()
    assert job(spark, empty_sample, root).isEmpty()
    assert lakehouse.read(ACTIVE_SENSORS).isEmpty()
    assert_same_rows(lakehouse.read(ACTIVE_SENSOR_READINGS), readings)


@pytest.mark.parametrize(
    "name",
    [
        "site_readings_clean",
        "site_consumer_ranking",
        "site_type_hour_profile",
        "temperature_band_profile",
        "maintenance_impact",
    ],
)
def test_result_view_is_queryable_by_job_name(spark, small_sample, name):
    JOBS[name](spark, small_sample)
    assert_matches_spec(spark.sql(f"SELECT * FROM {name}"), small_sample, name)


def test_anomaly_view_is_not_limited_to_top_twenty(spark, sample):
    assert JOBS["anomaly_investigation"](spark, sample).count() == 20
    anomaly_count = (
        JOBS["site_hourly_baseline"](spark, sample).filter("is_anomaly").count()
    )
    assert spark.table("consumption_anomalies").count() == anomaly_count > 20


def test_late_file_updates_daily_coverage(spark, small_sample, sample, tmp_path):
    JOBS["sector_demand_coverage"](spark, small_sample, str(tmp_path))
    updated_df = JOBS["sector_demand_coverage"](spark, sample, str(tmp_path))
    assert_matches_spec(updated_df, sample, "sector_demand_coverage")
