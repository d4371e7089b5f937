"""Tests for session handling, query plans and the CLI."""

import re
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.support import assert_matches_spec, assert_same_rows, physical_plan, settings
from wattmill import session
from wattmill.__main__ import main
from wattmill.catalog import JOBS
from wattmill.plans.carbon import emissions
from wattmill.plans.consumption import cleaning, hourly
from wattmill.plans.grid import diagnostics, profiles
from wattmill.sources.feeds import read_feed, materialize_registries
from wattmill.sources.lakehouse import Lakehouse
from wattmill.sources.tables import read_tables

LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kolkata",
    "spark.sql.ansi.enabled": "false",
}


def test_default_lakehouse_root_is_unique_and_under_checkpoint_root(spark):
    root = Lakehouse(spark).root.location
    assert root.startswith(session.get_checkpoint_root(spark))
    assert root != Lakehouse(spark).root.location


def test_temporary_stages_cleans_up_only_its_own_files(spark):
    def create_staged_file():
        (uri,) = session.stage(spark.range(3, numPartitions=1)).inputFiles()
        return Path(urlparse(uri).path)

    existing_file = create_staged_file()
    with session.temporary_stages():
        outer_file = create_staged_file()
        with pytest.raises(RuntimeError), session.temporary_stages():
            inner_files = [
                create_staged_file(),
                *session.run_concurrently(spark, [create_staged_file] * 2),
            ]
            raise RuntimeError("stopped by the test")
        assert outer_file.exists() and not any(
            file.parent.exists() for file in inner_files
        )
    assert existing_file.exists() and not outer_file.parent.exists()


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))


def test_default_settings_preserve_user_config_and_reset_on_exit(spark):
    user_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session.default_settings(spark, {user_key: "3", unset_key: "5"}):
        assert (spark.conf.get(user_key), spark.conf.get(unset_key)) == ("8", "5")
    assert spark.conf.get(unset_key, None) is None


@pytest.mark.parametrize(
    "name",
    [
        "site_medallion_run",
        "site_consumer_ranking",
        "curtailment_gain_waterfall",
        "meter_deviation_profiles",
        "crisis_priorities",
        "device_anomaly_history",
        "biogas_ph_series",
        "demand_response_refresh",
    ],
)
def test_results_do_not_depend_on_join_strategy_timezone_or_ansi_mode(
    spark, rough_sample, name
):
    with settings(spark, LARGE_CLUSTER_CONF):
        assert_matches_spec(JOBS[name](spark, rough_sample), rough_sample, name)


def test_job_defaults_apply_only_to_unset_config_keys(spark):
    new_session = spark.newSession()
    user_key = "spark.sql.files.maxPartitionBytes"
    new_session.conf.set(user_key, "1g")
    session.prepare_session(new_session)
    effective_conf = {key: new_session.conf.get(key) for key in session.JOB_DEFAULTS}
    assert effective_conf == {**session.JOB_DEFAULTS, user_key: "1g"}


def test_dashboard_pushes_down_device_kind_filter_and_prunes_columns(
    spark, small_sample
):
    plan = physical_plan(JOBS["inverter_risk"](spark, small_sample))
    assert "EqualTo(device_kind,solar)" in plan
    assert "power_kw" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("solar_performance_ratio", 0),
        ("dangerous_readings", 0),
        ("solar_production_statistics", 1),
        ("factory_energy_balance", 1),
        ("reading_cleaning_audit", 2),
        ("maintenance_impact", 4),
    ],
)
def test_jobs_have_expected_shuffle_count(spark, small_sample, name, shuffles):
    plan = physical_plan(JOBS[name](spark, small_sample))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles


def test_lookback_start_filters_scan_as_scalar_subquery(spark, small_sample):
    plan = physical_plan(JOBS["inverter_risk"](spark, small_sample))
    assert re.search(r"\(event_time#\d+ > Subquery subquery#\d+, \[id=#\d+\]\)", plan)


def test_as_of_dashboard_scans_once_and_pushes_down_both_time_bounds(
    spark, small_sample
):
    dashboard_df = JOBS["solar_cockpit"](
        spark, small_sample, as_of=datetime(2025, 3, 18, 12)
    )
    (pushed_filters,) = re.findall("PushedFilters: .*", physical_plan(dashboard_df))
    assert (
        "LessThanOrEqual(ingested_at," in pushed_filters
        and "GreaterThan(event_time," in pushed_filters
    )


@pytest.mark.parametrize(
    ("name", "limits"),
    [
        (
            "dangerous_readings",
            ["generator_temp_c,95.0", "vibration_mm_s,8.0", "h2s_ppm,500.0"],
        ),
        ("solar_lowest_output", ["irradiance,200.0"]),
        ("turbine_efficiency", ["wind_speed_ms,4.0", "wind_speed_ms,20.0"]),
    ],
)
def test_threshold_filters_are_pushed_down(spark, small_sample, name, limits):
    (pushed_filters,) = re.findall(
        "PushedFilters: .*", physical_plan(JOBS[name](spark, small_sample))
    )
    assert all(limit in pushed_filters for limit in limits)


def test_large_tables_are_not_shuffled_on_low_cardinality_keys(spark, sample_root):
    data_dir = str(sample_root / "sf0.1")
    production_df = read_feed(spark, data_dir, "source_production")
    lookups = ("emission_factors", "carbon_prices", "daily_weather")
    metering_dfs = read_tables(spark, data_dir, "load_curves", "meters")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        detail_df = emissions.emissions_detail(
            production_df, *materialize_registries(spark, data_dir, *lookups)
        )
        build_flags = diagnostics.low_consumption_flags
        build_profiles = profiles.deviation_profiles
        plans = list(
            map(
                physical_plan,
                [detail_df, build_flags(*metering_dfs), build_profiles(*metering_dfs)],
            )
        )
    low_cardinality_pattern = (
        r"hashpartitioning\((energy_source|report_date|client_type|peers)#\d+, \d+\)"
    )
    assert not re.search(low_cardinality_pattern, "".join(plans))
    assert plans[-1].count("load_curves.parquet") == 1


def test_maintenance_baseline_and_lags_share_one_sort(spark, small_sample):
    raw_df, maintenance_df = read_tables(
        spark, small_sample, "site_readings", "maintenance_events"
    )
    hourly_df = hourly.aggregate_site_hours(cleaning.clean_readings(raw_df))
    plan = physical_plan(
        hourly.with_lags(hourly.with_baseline(hourly_df, maintenance_df))
    )
    assert len(re.findall(r"^\(\d+\) Sort\b", plan, re.MULTILINE)) == 1


def test_feed_filter_is_pushed_down_and_lines_are_split_once(spark, small_sample):
    plan = physical_plan(JOBS["crisis_backup_batteries"](spark, small_sample))
    assert "EqualTo(file_name,storage_units.csv)" in plan
    assert plan.count("split(") == 1


def test_latest_events_applies_partial_window_limit_before_shuffle(spark, small_sample):
    plan = physical_plan(JOBS["latest_events_preview"](spark, small_sample))
    assert "row_number(), 10, Partial" in plan


def test_cli_lists_all_jobs(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        JOBS
    )


@pytest.mark.parametrize(
    ("name", "stored_as"),
    [
        ("solar_cockpit", "reports.solar_cockpit"),
        ("substation_losses", "silver.substation_losses"),
    ],
)
def test_cli_writes_job_result_to_table(lakehouse, small_sample, name, stored_as):
    main(["run", name, "--input", small_sample, "--output", lakehouse.root.location])
    assert_matches_spec(lakehouse.read(stored_as), small_sample, name)


def test_cli_builds_point_in_time_dashboard(spark, lakehouse, small_sample):
    common_args = ["--input", small_sample, "--output", lakehouse.root.location]
    main(
        [
            "run",
            "solar_cockpit",
            *common_args,
            "--as-of",
            "2025-03-18T13:00+01:00",
            "--period",
            "7",
        ]
    )
    main(
        ["run", "fleet_boards_as_of", *common_args, "--requests", "2025-03-18T12:00/7"]
    )
    snapshot_df = lakehouse.read("reports.fleet_boards_as_of").filter(
        "device_kind = 'solar'"
    )
    columns = ["device_id", "avg_power_kw", "health_score", "health_status"]
    assert_same_rows(
        lakehouse.read("reports.solar_cockpit").select(columns),
        snapshot_df.select(columns),
    )
    assert snapshot_df.count() > 0


def test_cli_runs_sql_on_stored_tables(spark, lakehouse, capsys):
    for row_count in (5, 7):
        lakehouse.replace("gold.ids", spark.range(row_count))
        main(
            [
                "sql",
                "SELECT count(*) AS n FROM gold.ids",
                "--tables",
                lakehouse.root.location,
            ]
        )
        assert f"|{row_count}  |" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("name", "view"),
    [
        ("stream_plant_production", "gold_plant_production"),
        ("stream_turbine_health_latest", "gold_turbine_board"),
        ("stream_threshold_alerts", "gold_threshold_alerts"),
    ],
)
def test_cli_sql_registers_merged_stream_tables_as_views(
    spark, lakehouse, rough_sample, name, view
):
    main(["run", name, "--input", rough_sample, "--output", lakehouse.root.location])
    main(["sql", f"SELECT count(*) FROM {view}", "--tables", lakehouse.root.location])
    assert_matches_spec(spark.table(view), rough_sample, name)


def test_docs_list_all_jobs():
    jobs_doc = (Path(__file__).parents[1] / "docs/jobs.md").read_text(encoding="utf-8")
    assert re.findall(r"^\| `(\w+)`", jobs_doc, re.MULTILINE) == list(JOBS)


def test_cli_rejects_unsupported_job_options(small_sample):
    with pytest.raises(SystemExit, match="does not take --start-at or --every"):
        main(
            [
                "run",
                "solar_cockpit",
                "--input",
                small_sample,
                "--start-at",
                "x",
                "--every",
                "y",
            ]
        )
