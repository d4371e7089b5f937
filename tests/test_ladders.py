"""Boundary tests for every threshold and label in the decision rules, independent of SQL."""

from datetime import date, datetime

import pytest

from tests.support import assert_same_rows, table
from wattmill.functions.times import DAY, HOUR
from wattmill.plans.carbon import emissions, supply
from wattmill.plans.consumption import gold, reports
from wattmill.plans.flexibility import response
from wattmill.plans.flexibility.scenarios import compare_scenarios
from wattmill.plans.grid import balance, diagnostics, fraud
from wattmill.plans.landing import city, crisis
from wattmill.plans.market import MarketRules, load_rules, load_scenarios
from wattmill.plans.telemetry import biogas, fleet, solar
from wattmill.sources.feeds import FEED_SCHEMAS
from wattmill.sources.tables import read_table

MONDAY = datetime(2025, 1, 6)
SITE_HOURS_SCHEMA = """site_id string, hour_start timestamp, site_type string, avg_mw double,
    baseline_mw double, baseline_7d_mw double, prediction_mw double, price_eur_mwh double,
    curtailment_price_eur_mwh double, flexible boolean, in_maintenance boolean, is_weekend boolean,
    is_anomaly boolean, z_score double, temperature_c double, wind_speed_ms double"""
PROFILES_SCHEMA = """meter_id string, reading_count int, zero_days int, avg_deviation_pct double,
    stddev_voltage double, stddev_consumption double, avg_consumption_kwh double"""
DEFAULT_SITE_HOUR = {
    **{
        "hour_start": MONDAY,
        "avg_mw": 1.0,
        "curtailment_price_eur_mwh": 100.0,
        "flexible": True,
    },
    **dict.fromkeys(["in_maintenance", "is_weekend", "is_anomaly"], False),
}


@pytest.fixture
def check(spark):
    """Apply a rule to one row per case and assert on its output columns; None expects no row."""

    def assert_rule(
        rule,
        inputs,
        outputs,
        cases,
        schema=SITE_HOURS_SCHEMA,
        key="site_id",
        defaults=DEFAULT_SITE_HOUR,
    ):
        rows = [
            {**defaults, key: repr(case), **dict(zip(inputs.split(), case))}
            for case in cases
        ]
        result_df = rule(table(spark, schema, rows)).select(key, *outputs.split())
        expected = {
            case: value if isinstance(value, tuple) else (value,)
            for case, value in cases.items()
            if value
        }
        assert_same_rows(
            result_df, [(repr(case), *values) for case, values in expected.items()]
        )

    return assert_rule


def make_feed_df(spark, name, columns, *records):
    rows = [
        {"line_id": n, **dict(zip(columns.split(), row))}
        for n, row in enumerate(records)
    ]
    return table(
        spark, f"line_id bigint, folder string, {FEED_SCHEMAS[name]}", rows
    ).fillna("f", "folder")


def make_df(spark, schema, columns, *records):
    return table(
        spark, schema, [dict(zip(columns.split(), record)) for record in records]
    )


def test_fraud_classification_thresholds(check):
    cases = {
        (31, 61, -99.0, 0.0, 0.0): "ZERO_CONSUMPTION",
        (31, 60, -60.1, 2.9, 0.0): "FRAUD_ACTIVE",
        (31, 0, -60.0, 2.9, 0.0): "FRAUD_SUSPECTED",
        (31, 0, -40.1, 2.9, 9.0): "FRAUD_SUSPECTED",
        (31, 0, -40.0, 2.9, 0.0): "NORMAL",
        (31, 0, -99.0, 3.0, 0.0): "NORMAL",
        (31, 0, -99.0, 5.1, 9.0): "METER_FAULTY",
        (31, 0, 0.0, 5.0, 8.1): "METER_ERRATIC",
        (31, 0, None, None, 8.0): "NORMAL",
        (30, 61, -99.0, 0.0, 0.0): None,
    }
    inputs = (
        "reading_count zero_days avg_deviation_pct stddev_voltage stddev_consumption"
    )
    defaults = {"avg_consumption_kwh": 10.0}
    check(
        fraud.with_rule_type,
        inputs,
        "rule_type",
        cases,
        PROFILES_SCHEMA,
        "meter_id",
        defaults,
    )


def test_battery_action_thresholds(check, tmp_path):
    def check_recommendations(cases, rules=MarketRules()):
        def recommend_actions(df):
            return response.recommend_battery_actions(df.drop("hour_start"), df, rules)

        schema = f"hour_start timestamp, price_eur_mwh double, {FEED_SCHEMAS['battery_readings']}"
        defaults = {
            "hour_start": MONDAY,
            "read_at": MONDAY,
            "battery_id": "B",
            "power_mw": 2.0,
        }
        outputs = "battery_action discharge_gain_eur"
        check(
            recommend_actions,
            "soc_pct price_eur_mwh",
            outputs,
            cases,
            schema,
            defaults=defaults,
        )

    check_recommendations(
        {
            (19.9, 300.0): ("Charger (SOC bas)", 0.0),
            (20.0, 300.0): ("Aucune action", 0.0),
            (40.0, 300.0): ("Aucune action", 0.0),
            (40.1, 300.0): ("Décharger (prix élevé)", 600.0),
            (40.1, 299.9): ("Aucune action", 0.0),
            (79.9, 200.0): ("Aucune action", 0.0),
            (79.9, 199.9): ("Charger (prix bas)", 0.0),
            (80.0, 199.9): ("Aucune action", 0.0),
            (90.0, 10.0): ("Aucune action", 0.0),
            (90.1, 10.0): ("Décharger (SOC haut)", 20.0),
            (90.1, None): ("Décharger (SOC haut)", None),
            (None, 300.0): ("Aucune action", 0.0),
        }
    )
    (tmp_path / "rules.json").write_text('{"min_soc_pct": 25, "very_high_price": 250}')
    override_cases = {
        (24.0, 1.0): ("Charger (SOC bas)", 0.0),
        (50.0, 250.0): ("Décharger (prix élevé)", 500.0),
    }
    check_recommendations(override_cases, load_rules(str(tmp_path / "rules.json")))


def test_scenarios_load_from_file_and_count_changed_decisions(spark, tmp_path):
    (tmp_path / "scenarios.json").write_text(
        '{"keen": {"high_price": 150, "high_load_ratio": 1}}'
    )
    base_row = {**DEFAULT_SITE_HOUR, "baseline_mw": 0.8}
    hourly_df = table(
        spark,
        SITE_HOURS_SCHEMA,
        [{**base_row, "price_eur_mwh": p} for p in (149.0, 150.0, 200.0)],
    )
    batteries_df = hourly_df.selectExpr(
        "price_eur_mwh", "50D AS avg_soc_pct", "1D AS avg_power_mw"
    )
    assert_same_rows(
        compare_scenarios(
            hourly_df, batteries_df, load_scenarios(str(tmp_path / "scenarios.json"))
        ),
        [
            ("keen", "recommended_action", "Aucune action", 1, 0, 0.0),
            ("keen", "recommended_action", "Effacement partiel", 2, 1, 60.0),
            ("keen", "consumption_flag", "Consommation anormalement haute", 3, 3, None),
            ("keen", "battery_action", "Charger (prix bas)", 1, 0, 0.0),
            ("keen", "battery_action", "Aucune action", 2, 1, 0.0),
        ],
    )
    with pytest.raises(ValueError, match="high_prize"):
        MarketRules.of({"high_prize": 1})


def test_curtailment_signals_and_gains(check):
    cases = {
        (1.0, 300.5, True): ("EFFACEMENT MAX", 60.15),
        (1.0, 300.0, True): ("EFFACEMENT PARTIEL", 60.0),
        (1.0, 200.5, True): ("EFFACEMENT PARTIEL", 30.15),
        (1.0, 200.0, True): ("Aucune action", 30.0),
        (1.0, 50.0, True): ("Aucune action", 0.0),
        (1.0, 49.5, True): ("CONSOMMER", 0.0),
        (0.51, None, True): ("Aucune action", 0.0),
        (0.5, 400.0, True): None,
        (1.0, 400.0, False): None,
    }
    inputs = "avg_mw price_eur_mwh flexible"
    check(gold.curtailment, inputs, "action_signal potential_gain_eur", cases)


def test_alert_types_and_priorities(check):
    cases = {
        (True, 300.1, 1.0): ("Consommation anormale", "CRITIQUE", 1),
        (True, 300.0, 9.0): ("Consommation anormale", "HAUTE", 2),
        (False, 300.1, 9.0): ("Prix spot très élevé", "HAUTE", 2),
        (False, None, 2.01): ("Erreur prédiction élevée", "MOYENNE", 3),
        (False, 300.0, 2.0): None,
    }
    inputs = "is_anomaly price_eur_mwh prediction_mw"
    check(gold.active_alerts, inputs, "alert_type priority priority_rank", cases)


def test_temperature_bands(check):
    bands = {
        "Très froid": [4.9],
        "Froid": [5.0, 9.9],
        "Frais": [10.0, 14.9],
        "Doux": [15.0, 19.9],
    }
    bands |= {"Chaud": [20.0], None: [None]}
    cases = {
        (temperature,): band
        for band, boundaries in bands.items()
        for temperature in boundaries
    }
    check(reports.temperature_profile, "temperature_c", "temperature_band", cases)


def test_anomaly_contexts(check):
    cases = {
        (9.0, True, True): "Maintenance en cours",
        (9.0, False, True): "Weekend",
        (2.01, False, False): "Surconsommation +100%",
        (2.0, False, False): "À investiguer",
        (0.5, False, False): "À investiguer",
        (0.49, False, False): "Sous-consommation -50%",
    }
    defaults = {**DEFAULT_SITE_HOUR, "is_anomaly": True, "baseline_7d_mw": 1.0}
    inputs = "avg_mw in_maintenance is_weekend"
    check(
        reports.anomalies_in_context,
        inputs,
        "anomaly_context",
        cases,
        defaults=defaults,
    )


def test_management_alerts_and_opportunities(spark):
    prices = {0: 300.0, 1: 300.1, 2: 200.0, 3: 200.1}
    anomaly_row = {"site_id": "S", "is_anomaly": True}
    site_hours = [
        {**anomaly_row, "hour_start": MONDAY + n * HOUR, "price_eur_mwh": prices.get(n)}
        for n in [*range(10), 23, 25]
    ]
    site_hours = table(spark, SITE_HOURS_SCHEMA, site_hours)
    sites = [("at", 30.0, 50.0), ("beyond", 29.9, 50.1)]
    sites = spark.createDataFrame(
        sites, ["site_id", "load_factor_pct", "prediction_error_pct"]
    )
    assert_same_rows(
        reports.management_alerts(site_hours, sites),
        [
            ("low_load_factor", "beyond", None, 29.9),
            ("poor_forecast", "beyond", None, 50.1),
            ("anomaly_burst", "S", MONDAY + 23 * HOUR, 11.0),
            ("price_peak", None, MONDAY + HOUR, 300.1),
        ],
    )
    matrix_df = reports.opportunity_matrix(site_hours).select(
        "hour_of_day", "sunday", "monday"
    )
    assert_same_rows(matrix_df, [(0, 0, 1), (1, 0, 1), (3, 0, 1)])


def test_low_consumption_flags_and_zero_consumption_counts(spark):
    # Non-zero meters average 100 kWh, and voltage offsets of (-d, 0, d) have a standard deviation of d.
    profiles = {
        "zero": (0, 9),
        "a": (19.9, 9),
        "b": (20, 0),
        "c": (39.9, 0),
        "d": (40, 5),
    }
    profiles |= {"e": (380.2, 5.1)}
    readings = [
        (meter, float(kwh), 230.0 + sign * d)
        for meter, (kwh, d) in profiles.items()
        for sign in (-1, 0, 1)
    ]
    curves_df = make_df(
        spark, "load_curves", "meter_id consumption_kwh voltage_avg_v", *readings
    )
    households = [(meter_id, "home") for meter_id in [*profiles, "silent", "mute"]]
    meters_df = make_df(spark, "meters", "meter_id client_type", *households)
    flags_df = diagnostics.low_consumption_flags(curves_df, meters_df).select(
        "meter_id", "initial_flag"
    )
    assert dict(flags_df.collect()) == {
        **{"zero": "ZERO_CONSUMPTION", "a": "CRITICAL_LOW", "e": "VOLTAGE_ANOMALY"},
        **dict.fromkeys("bc", "SUSPICIOUS_LOW"),
    }
    assert_same_rows(
        diagnostics.zero_consumption_by_type(curves_df, meters_df),
        [("home", 8, 1, 12.5)],
    )


def test_meter_balance_applies_corrections_and_imputes_missing_days(spark):
    day1, day2, day3 = (date(2025, 4, day) for day in (1, 2, 3))
    records = [
        (1, "X", day1, 50.0),
        (2, "X", day1, 30.0),
        (3, "X", day1, None),
        (4, "X", day2, 30.0),
    ]
    columns = "reading_id substation_id reading_date delivered_kwh"
    outflows_df = make_df(
        spark, "substation_outflows", columns, *records, (5, "Y", day1, 0.0)
    )
    records = [
        (1, "m", day1, 99.0),
        (2, "m", day1, 10.0),
        (3, "m", day3, 30.0),
        (4, "?", day1, 7.0),
    ]
    columns = "reading_id meter_id reading_date consumption_kwh"
    readings_df = make_df(spark, "meter_readings", columns, *records)
    meters_df = make_df(
        spark, "meters", "meter_id substation_id", ("m", "X"), ("silent", "X")
    )
    assert_same_rows(
        balance.meter_balance(outflows_df, readings_df, meters_df),
        [
            ("X", 2, 2, 3, 60.0, 10.0, 20.0, 30.0, 50.0, 4.5, 1),
            ("Y", 1, 0, 0, 0.0, 0.0, 0.0, 0.0, None, 0.0, 2),
        ],
    )


@pytest.mark.parametrize("active", [8, 9])
def test_city_breaches_backlog_and_alerts(spark, active):
    sensor_rows = [
        (str(n), "north", "t", "Actif" if n else "actif") for n in range(active + 1)
    ]
    sensors_df = make_feed_df(
        spark, "sensors", "sensor_id district sensor_type sensor_state", *sensor_rows
    )
    thresholds = "sensor_type max_consumption_kwh min_voltage_v max_voltage_v"
    thresholds = make_df(
        spark, FEED_SCHEMAS["sensor_thresholds"], thresholds, ("t", 5.0, 220, 240)
    )
    values = [("0", 9.0, 0.0), ("1", 5.0, 220.0), ("1", None, 240.0), ("2", 5.1, 219.9)]
    columns = "sensor_id consumption_kwh voltage_v read_at"
    readings_df = make_feed_df(
        spark, "sensor_readings", columns, *values, ("2", 0.0, 240.1, MONDAY)
    )
    incidents_df = make_feed_df(
        spark,
        "incidents",
        "incident_id sensor_id severity resolved",
        *[("eased", "1", "Critique", False), ("eased", "1", "Haute", True)],
        *[("worse", "0", "Faible", None), ("worse", "0", "Critique", True)],
        *[
            (None, "1", "Critique", False),
            ("a", "1", "Moyenne", True),
            ("b", "1", "haute", False),
        ],
    )
    breaches_df = city.threshold_breaches(
        readings_df, city.filter_active_sensors(sensors_df), thresholds
    )
    assert_same_rows(
        breaches_df.select("breach", "measured_value"),
        [("CONSUMPTION_HIGH", 5.1), ("VOLTAGE_LOW", 219.9), ("VOLTAGE_HIGH", 240.1)],
    )
    assert_same_rows(
        city.incident_backlog(incidents_df).select(
            "severity", "severity_rank", "unresolved_count"
        ),
        [
            ("Critique", 1, 2),
            ("Haute", 2, 0),
            ("Moyenne", 3, 0),
            ("Faible", 4, 0),
            ("haute", 5, 1),
        ],
    )
    kpis_df = city.network_kpis(sensors_df, readings_df, incidents_df)
    assert_same_rows(
        city.operator_alerts(sensors_df, incidents_df, breaches_df, kpis_df),
        [
            ("critical_incident", "worse", "north", None, None),
            ("threshold_breach", "2", "north", MONDAY, 3.0),
            *[("inactive_sensors", "network", None, None, 100 / 9)] * (active == 8),
        ],
    )


def test_situation_report_uses_latest_record_per_fault_and_battery(spark):
    fault_rows = [
        ("F", "Critique", 90.0),
        ("F", "Critique", 40.0),
        *[(None, "Mineure", 5.0)] * 2,
    ]
    batteries_df = make_feed_df(
        spark,
        "storage_units",
        "battery_id capacity_mwh charge_text unit_state",
        *[("twice", 100, "75", "Disponible")] * 2,
        *[("failed", 500, "90", "Disponible"), ("failed", 500, "90", "En panne")],
    )
    faults_df = make_feed_df(spark, "faults", "fault_id severity lost_mw", *fault_rows)
    assert_same_rows(
        crisis.situation_report(faults_df, batteries_df),
        [("f", 3, 2, 1, 50.0, 1, 75.0, 1.5)],
    )


def test_supply_normalises_units_and_date_formats(spark):
    day = date(2025, 1, 2)
    demand_rows = [
        ("02/01/2025", 30.0, 1),
        ("2025-01-02", 10.0, 2),
        ("01/02/2025", 0.0, 1),
        ("?",),
    ]
    demand_df = make_feed_df(
        spark,
        "sector_consumption",
        "date_text consumption_kwh site_count",
        *demand_rows,
    )
    production_df = make_feed_df(
        spark, "source_production", "report_date production_kwh", (day, 6.0), (day, 4.0)
    )
    expected = [(day, 40.0, 3, 10.0, 0.25), (date(2025, 2, 1), 0.0, 1, None, None)]
    assert_same_rows(supply.demand_coverage(demand_df, production_df), expected)
    unified_df = supply.unify_renewables(
        make_feed_df(
            spark,
            "solar_parks",
            "report_date park_id production_kwh",
            *[(day, "s", 1.0)] * 2,
        ),
        make_feed_df(
            spark,
            "wind_parks",
            "report_date park_code production_mwh",
            (day, "w", 2.0),
            (day,),
        ),
        make_feed_df(
            spark,
            "hydro_plants",
            "date_text plant_id production_kwh",
            ("02/01/2025", "h", 3.0),
        ),
    )
    expected = [
        ("solar", "s", day, 1.0),
        ("wind", "w", day, 2000.0),
        ("hydro", "h", day, 3.0),
    ]
    assert_same_rows(unified_df.drop("plant_state"), expected)


def test_emissions_projection_resets_each_year_and_forward_fills_price(spark):
    year_end = date(2024, 12, 31)
    daily_rows = [
        (year_end - 4 * DAY, 1.0),
        (year_end - 3 * DAY, None),
        (year_end - DAY, 5.0),
        (year_end + DAY, 2.0),
    ]
    emissions_df = spark.createDataFrame(
        daily_rows, "report_date date, emissions_tonnes double"
    )
    quotes = [
        (year_end - 2 * DAY, 80.0),
        (year_end - DAY, None),
        (year_end + 2 * DAY, 99.0),
    ]
    prices_df = make_feed_df(
        spark, "carbon_prices", "report_date eur_per_tonne", *quotes
    )
    targets_df = make_feed_df(
        spark, "esg_targets", "target_year max_tonnes", (2024, 5.0)
    )
    assert_same_rows(
        emissions.project_annual_emissions(emissions_df, prices_df, targets_df),
        [
            (year_end - 4 * DAY, 1.0, 5.0, 5.0, 0.0, False, None, None),
            (year_end - DAY, 6.0, 9.0, 5.0, 4.0, True, 80.0, 320.0),
            (year_end + DAY, 2.0, 730.0, None, None, None, 80.0, None),
        ],
    )


def test_inverter_maintenance_risk_levels(spark):
    dust_event = {"anomaly": "dust_buildup", "efficiency_pct": 11.9}
    cases = {
        "CRITIQUE - Panne onduleur": [
            {"anomaly": "inverter_fault", "panel_temp_c": 99.0}
        ],
        "ELEVE - Surchauffe": [{"panel_temp_c": 75.1}, *[dust_event] * 4],
        "ELEVE - Anomalies frequentes": [{"panel_temp_c": 75.0}, *[dust_event] * 4],
        "MOYEN - Rendement faible": [{"anomaly": "None"}, *[dust_event] * 3],
        "NORMAL": [{"efficiency_pct": 12.0}],
    }
    defaults = {"device_kind": "solar", "event_time": MONDAY, "ingested_at": MONDAY}
    events = [
        {**defaults, "device_id": risk, **record}
        for risk, records in cases.items()
        for record in records
    ]
    risks_df = solar.assess_maintenance_risk(table(spark, "device_events", events))
    assert_same_rows(risks_df.select("device_id", "risk_level"), zip(cases, cases))


def test_digester_safe_operating_ranges(check):
    unsafe_statuses = ("HORS ZONE", "HORS ZONE", "DANGER", "PAUVRE")
    cases = {
        (35.0, 6.5, 499.9, 50.1): ("OK",) * 4,
        (42.0, 7.8, 0.0, 99.0): ("OK",) * 4,
        (34.9, 6.49, 500.0, 50.0): unsafe_statuses,
        (42.1, 7.81, None, None): unsafe_statuses,
    }
    inputs = "digester_temp_c ph h2s_ppm methane_pct"
    outputs = "temp_status ph_status h2s_status methane_status"
    defaults = {"device_kind": "biogas"}
    check(
        biogas.zone_status,
        inputs,
        outputs,
        cases,
        "device_events",
        "device_id",
        defaults,
    )


def test_null_and_nan_are_not_dangerous_with_predicate_pushdown(spark, tmp_path):
    readings = [("wind", value) for value in (95.0, 95.1, float("nan"), None)]
    events_df = make_df(
        spark, "device_events", "device_kind generator_temp_c", *readings
    )
    events_df.coalesce(1).write.parquet(str(tmp_path / "device_events.parquet"))
    dangerous_df = read_table(
        spark, str(tmp_path), "device_events", where=fleet.is_dangerous()
    )
    assert_same_rows(dangerous_df.select("generator_temp_c"), [(95.1,)])
