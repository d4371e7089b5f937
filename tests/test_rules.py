"""Boundary-value tests for business rules, which sample data rarely covers."""

import re
from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, physical_plan, table
from wattmill.functions.times import HOUR, MINUTE
from wattmill.operators import neighbours
from wattmill.plans.carbon import emissions
from wattmill.plans.consumption import cleaning, forecast, hourly
from wattmill.plans.flexibility import response
from wattmill.plans.grid import fraud, network
from wattmill.plans.landing import crisis
from wattmill.plans.market import MarketRules
from wattmill.plans.telemetry import biogas, fleet, solar, wind
from wattmill.sources.feeds import FEED_SCHEMAS

MONDAY = datetime(2025, 1, 6)


def device_events(spark, device_kind, readings_by_device):
    rows = [
        {"device_id": device, "event_time": MONDAY + n * MINUTE, **reading}
        for device, readings in readings_by_device.items()
        for n, reading in enumerate(readings)
    ]
    defaults = {"device_kind": device_kind, "ingested_at": MONDAY}
    events = [{**defaults, "event_id": n, **row} for n, row in enumerate(rows)]
    return table(spark, "device_events", events)


def make_feed_df(spark, feed_name, records):
    rows = [{"line_id": n, **record} for n, record in enumerate(records)]
    return table(
        spark, f"line_id bigint, folder string, {FEED_SCHEMAS[feed_name]}", rows
    )


def collect_as_dict(df, key_col, value_col):
    return dict(df.select(key_col, value_col).collect())


def test_inverter_health_score_uses_most_severe_condition(spark):
    readings = {
        "0": [{"anomaly": "inverter_fault"}] + [{"anomaly": "overheat"}] * 6,
        "25": [{"anomaly": "overheat"}] * 3,
        "50": [{"anomaly": "overheat"}] * 2 + [{"anomaly": "unheard of"}] * 4,
        "60": [{"anomaly": "dust_buildup", "efficiency_pct": 11.9}] * 5,
        "70": [{"efficiency_pct": 12.0, "power_kw": 29.9, "capacity_kw": 100}],
        "85": [{"power_kw": 30.0, "capacity_kw": 100}],
        "100": [{"power_kw": 1.0, "capacity_kw": 0}] + [{"anomaly": "None"}] * 9,
    }
    stale_readings = {"gone": [{"event_time": MONDAY - 30 * MINUTE}]}
    dashboard_df = solar.cockpit(
        device_events(spark, "solar", readings | stale_readings)
    )
    assert collect_as_dict(dashboard_df, "device_id", "health_score") == {
        score: int(score) for score in readings
    }


def test_power_drop_must_exceed_thirty_percent_in_daylight(spark):
    def make_daylight_readings(*powers):
        return [{"power_kw": power, "irradiance": 201.0} for power in powers]

    low_light_readings = [{"power_kw": 0.0, "irradiance": 200.0}]
    readings = {
        "just": make_daylight_readings(200.0, 139.9),
        "not quite": make_daylight_readings(200.0, 139.92),
        "hole": make_daylight_readings(200.0, None, 1.0),
        "clouded": make_daylight_readings(200.0)
        + low_light_readings
        + make_daylight_readings(199.0),
    }
    drops_df = solar.detect_power_drops(device_events(spark, "solar", readings))
    assert [row.device_id for row in drops_df.collect()] == ["just"]


def test_turbine_health_thresholds_are_exclusive(spark):
    readings = {
        "NORMAL": [{"generator_temp_c": 85.0, "vibration_mm_s": 6.0}],
        "ATTENTION": [{"generator_temp_c": 95.0, "vibration_mm_s": 8.0}],
        "CRITIQUE": [{"vibration_mm_s": 8.1}],
    }
    health_df = wind.health(device_events(spark, "wind", readings))
    assert collect_as_dict(health_df, "device_id", "health_status") == {
        status: status for status in readings
    }


def test_digester_health_score_uses_most_severe_condition(spark):
    readings = {
        "0": [{"h2s_ppm": 701.0}],
        "25": [{"ph": 6.0, "h2s_ppm": 700.0}],
        "50": [{"ph": 6.5, "h2s_ppm": 500.0, "anomaly": "acidification"}] * 6,
        "65": [{"digester_temp_c": 33.0}],
        "80": [{"digester_temp_c": 36.0, "methane_pct": 50.0}],
        "100": [{}],
    }
    dashboard_df = biogas.cockpit(device_events(spark, "biogas", readings))
    assert collect_as_dict(dashboard_df, "device_id", "health_score") == {
        score: int(score) for score in readings
    }
    assert (
        collect_as_dict(dashboard_df, "anomaly_text", "ph_text")["6 (Acid:6 H2S:0)"]
        == "6.50 [min:6.50]"
    )


@pytest.mark.parametrize(
    ("watch", "verdict"),
    [(False, "FONCTIONNEMENT NORMAL"), (True, "SURVEILLANCE RENFORCEE")],
)
def test_low_methane_affects_global_risk_only_when_enabled(spark, watch, verdict):
    events_df = device_events(spark, "biogas", {"D": [{"methane_pct": 40.0}]})
    risk_df = biogas.assess_process_risk(events_df, watch_poor_methane=watch)
    assert collect_as_dict(risk_df, "methane_risk", "global_risk") == {"ROUGE": verdict}


def test_interpolates_only_single_gaps_within_one_hour_including_across_midnight(spark):
    series = [
        ("2025-01-05 23:30:00", 1.0, 1.0),
        ("2025-01-06 00:00:00", -999.0, 2.0),
        ("2025-01-06 00:30:00", 3.0, 3.0),
        ("2025-01-06 01:00:00", 10.0, None),
        ("2025-01-06 01:30:01", 5.0, 5.0),
        ("2025-01-06 01:40:00", None, None),
        ("2025-01-06 01:50:00", None, None),
        ("2025-01-06 02:00:00", 7.0, 7.0),
    ]
    raw_rows = [
        {"site_id": "S", "time_text": text, "consumption_mw": raw_mw}
        for text, raw_mw, _ in series
    ]
    interpolated_df = cleaning.interpolate_gaps(
        table(spark, "site_readings", raw_rows * 2)
    )
    values = [
        row.consumption_mw for row in interpolated_df.orderBy("reading_time").collect()
    ]
    assert values == [expected for *_, expected in series]


def make_readings_with_nulls(num_sites):
    """Return ten readings per site around midnight, with null consumption at midnight."""
    return [
        {
            "site_id": f"S{site}",
            "time_text": str(MONDAY + n * 15 * MINUTE),
            "consumption_mw": load,
        }
        for site in range(num_sites)
        for n, load in enumerate([1.0] * 5 + [None] + [3.0] * 4, start=-5)
    ]


@pytest.mark.parametrize("sites", [100, 500])
def test_interpolation_partition_size_stays_bounded_as_input_grows(
    spark, monkeypatch, sites
):
    monkeypatch.setattr(neighbours, "TASK_ROWS", 200, raising=False)
    interpolated_df = cleaning.interpolate_gaps(
        table(spark, "site_readings", make_readings_with_nulls(sites))
    )
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange", physical_plan(interpolated_df), re.MULTILINE
            )
        )
        == 1
    )
    partition_sizes = interpolated_df.rdd.glom().map(len).collect()
    assert sum(partition_sizes) == 10 * sites and max(partition_sizes) <= 2 * 200


def test_skewed_timestamp_is_deduplicated_in_parallel_and_used_for_interpolation(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "TASK_ROWS", 200)
    skewed_key = {"site_id": "S0", "time_text": str(MONDAY - 15 * MINUTE)}
    raw_rows = make_readings_with_nulls(2) + [
        {**skewed_key, "consumption_mw": load} for load in [5.0, 9.0] * 150
    ]
    interpolated_df = cleaning.interpolate_gaps(table(spark, "site_readings", raw_rows))
    assert re.search(r"hashpartitioning\(.*usable_mw", physical_plan(interpolated_df))
    assert interpolated_df.count() == 20
    expected = [("S0", MONDAY, 4.0, True), ("S1", MONDAY, 2.0, True)]
    assert_same_rows(interpolated_df.filter("interpolated"), expected)


def test_baseline_and_lags_are_time_based_and_baseline_excludes_weekends_and_maintenance(
    spark,
):
    loads = {0: 1.0, 24: 9.0, 144: 9.0, 168: 3.0, 169: 5.0}
    hourly_df = spark.createDataFrame(
        [("S", MONDAY + hour * HOUR, load) for hour, load in loads.items()],
        "site_id string, hour_start timestamp, avg_mw double",
    )
    maintenance = {
        "site_id": "S",
        "start_time": MONDAY + MINUTE,
        "end_time": MONDAY + 24 * HOUR,
    }
    baseline_df = hourly.with_baseline(
        hourly_df, table(spark, "maintenance_events", [maintenance, maintenance])
    )
    assert_same_rows(
        hourly.with_lags(baseline_df).select(
            "baseline_7d_mw", "lag_1d_mw", "lag_7d_mw"
        ),
        [
            (1.0, None, None),
            (1.0, 1.0, None),
            (1.0, None, None),
            (2.0, 9.0, 1.0),
            (4.0, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("hours", "training"), [(1, 0), (2, 1), (5, 4), (9, 7), (15, 12)]
)
def test_forecast_trains_on_first_eighty_percent_of_hours(spark, hours, training):
    rows = [
        (site, MONDAY + n * HOUR, 2.0 if n < training else 9.0, *[float(n)] * 8)
        for n in range(hours)
        for site in ("A", "B")[: 1 + n % 2]
    ]
    features_df = spark.createDataFrame(
        rows, ["site_id", "hour_start", "avg_mw", *forecast.FEATURES]
    )
    split_df = forecast.split_train_test(features_df)
    assert all(
        (row.split_name == "train") == (row.avg_mw == 2) for row in split_df.collect()
    )
    predictions = forecast.predict(split_df, forecast.train(split_df)).collect()
    assert [row.prediction_mw for row in predictions] == [2.0] * (
        len(rows) if training else 0
    )


def test_higher_crisis_levels_include_more_fault_severities(spark):
    faults = [
        {"folder": str(critical_count), "severity": severity}
        for critical_count in (0, 5, 6, 10, 11)
        for severity in [
            None,
            "Mineure",
            "Majeure",
            "critique",
            *["Critique"] * critical_count,
        ]
    ]
    repairs_df = crisis.repair_priorities(make_feed_df(spark, "faults", faults))
    assert_same_rows(
        repairs_df.groupBy("folder", "crisis_level").max("repair_order"),
        [("5", 1, 5), ("6", 2, 7), ("10", 2, 11), ("11", 3, 15)],
    )


def test_free_text_charge_values_are_compared_numerically(spark):
    charge_texts = [
        "100",
        " +50.5 ",
        "9",
        "50",
        "64,2",
        "73%",
        "1e2",
        "60.",
        "NaN",
        "\t70",
        None,
    ]
    units = [{"unit_state": "Disponible", "charge_text": text} for text in charge_texts]
    backups_df = crisis.backup_batteries(make_feed_df(spark, "storage_units", units))
    assert collect_as_dict(backups_df, "line_id", "charge_pct") == {0: 100, 1: 50.5}


def test_ytd_emissions_can_exceed_cap_when_each_day_is_compliant(spark):
    days = [date(2024, 12, 30), date(2024, 12, 31), date(2025, 1, 1), date(2026, 1, 1)]
    detail_df = spark.createDataFrame(
        [(day, "Fossile", 1.0, 60.0, 1.0) for day in days],
        ["report_date", "category", *emissions.TOTAL_COLUMNS],
    )
    caps = [{"target_year": year, "max_tonnes": 60.0} for year in (2024, 2025)]
    daily_df = emissions.daily_compliance(
        detail_df, make_feed_df(spark, "esg_targets", caps)
    )
    assert collect_as_dict(daily_df, "report_date", "compliant") == dict(
        zip(days, [True, True, True, None])
    )
    assert collect_as_dict(daily_df, "report_date", "ytd_compliant") == dict(
        zip(days, [True, False, True, None])
    )


@pytest.mark.parametrize(
    ("options", "action"),
    [
        ({}, response.PARTIAL_CUT),
        ({"signal_on": "max_price_eur_mwh"}, response.FULL_CUT),
        ({"rules": MarketRules(high_price=250)}, response.NO_ACTION),
    ],
)
def test_price_signal_uses_configured_column_and_thresholds(spark, options, action):
    base_row = {
        "avg_mw": 2.0,
        "price_eur_mwh": 199.99999999999,
        "max_price_eur_mwh": 300.0,
        "curtailment_price_eur_mwh": 100.0,
        "flexible": True,
    }
    hourly_df = spark.createDataFrame(
        [{**base_row, "in_maintenance": flag} for flag in (False, True)]
    )
    recommendations_df = response.with_recommendation(hourly_df, **options)
    expected = {False: action, True: response.NO_ACTION}
    assert (
        collect_as_dict(recommendations_df, "in_maintenance", "recommended_action")
        == expected
    )


def test_last_intervention_uses_latest_non_null_date_and_breaks_ties_by_max_outcome(
    spark,
):
    early, late = date(2024, 7, 1), date(2025, 1, 1)
    outcomes = [
        (early, "ok"),
        (late, None),
        (late, "inconclusive"),
        (late, "anomaly"),
        (None, "z"),
    ]
    records = [
        {"meter_id": "M", "intervention_date": day, "outcome": outcome}
        for day, outcome in outcomes
    ]
    interventions_df = table(
        spark, "interventions", [*records, {"meter_id": "N", "outcome": "ok"}]
    )
    meters_df = spark.createDataFrame([("M",), ("N",)], "meter_id string")
    assert_same_rows(
        fraud.with_last_intervention(meters_df, interventions_df),
        [("M", late, "inconclusive", True), ("N", None, None, False)],
    )


def test_action_plan_prioritises_losses_over_load_without_cost_overflow(spark):
    readings = {
        "both": (15.1, 95.0),
        "strained": (15.0, 90.1),
        "leaky": (10.1, 90.0),
        "ok": (10.0, 9.0),
    }
    measures = [
        {"substation_id": name, "loss_pct": loss, "max_load_pct": load}
        for name, (loss, load) in readings.items()
    ]
    substation_rows = [
        {"substation_id": name, "capacity_kva": 10**9} for name in readings
    ]
    substations_df = table(spark, "substations", substation_rows)
    losses_df = network.substation_losses(
        table(spark, "substation_measures", measures), substations_df
    )
    costs = collect_as_dict(
        network.action_plan(losses_df, substations_df), "substation_id", "fix_cost_eur"
    )
    assert costs == {"both": 50 * 10**9, "strained": 30 * 10**9, "leaky": 5000}


def test_detects_resolved_and_ongoing_outages_longer_than_five_minutes(spark):
    def make_messages(*minutes):
        now = MONDAY + 60 * MINUTE
        return [
            {"event_time": MONDAY + n * MINUTE, "ingested_at": now} for n in minutes
        ]

    messages = {
        "steady": make_messages(50, 55, 55),
        "back": make_messages(1, 2, 58),
        "gone": make_messages(54),
    }
    assert_same_rows(
        fleet.detect_outages(device_events(spark, "wind", messages)).drop(
            "device_kind", "plant_name"
        ),
        [
            ("back", MONDAY + 2 * MINUTE, MONDAY + 58 * MINUTE, 56.0),
            ("gone", MONDAY + 54 * MINUTE, None, 6.0),
        ],
    )


def test_inverter_underperformance_is_relative_to_same_plant(spark):
    def make_readings(plant, power, capacity=100):
        base_fields = {"irradiance": 1000.0, "capacity_kw": capacity}
        return [{"plant_name": plant, "power_kw": power, **base_fields}]

    readings = {
        "small": make_readings("new", 10.0, capacity=50),
        "large": make_readings("new", 40.0, capacity=200),
        "sound": make_readings("new", 20.0),
        "at the limit": make_readings("new", 18.0),
        "dirty": make_readings("new", 17.9),
        "aged": make_readings("old", 12.0),
    }
    inverters_df = solar.detect_underperformance(
        device_events(spark, "solar", readings)
    )
    shortfalls = collect_as_dict(
        inverters_df.filter("is_lagging"), "device_id", "shortfall_kw"
    )
    assert shortfalls == {"dirty": pytest.approx(2.1)}
