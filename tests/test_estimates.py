"""Test approximate and ML jobs: exact matches where possible, error bounds otherwise."""

import bisect
import math

import numpy as np
import pytest

from tests.support import assert_same_rows, query_spec
from wattmill.plans.grid import jobs as grid
from wattmill.plans.grid import study
from wattmill.plans.telemetry.fleet import PERCENTILES
from wattmill.plans.telemetry.jobs import device_percentile_spread
from wattmill.sources.lakehouse import Lakehouse
from wattmill.streaming.jobs import stream_active_devices

FIELD_INTERVENTIONS = {
    "FRAUD_ACTIVE": (1, "Agent anti-fraude + equipement verification"),
    "ZERO_CONSUMPTION": (2, "Agent anti-fraude + verification terrain"),
    "FRAUD_SUSPECTED": (3, "Agent anti-fraude standard"),
    "METER_FAULTY": (4, "Technicien + compteur remplacement"),
    "METER_ERRATIC": (5, "Technicien diagnostic"),
    "ML_ANOMALY": (5, "Investigation approfondie"),
}


@pytest.fixture(scope="module", params=["sample", "rough_sample"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def scores(spark, data_dir):
    return grid.meter_anomaly_scores(spark, data_dir).collect()


@pytest.fixture(scope="module")
def over_typed_meters(data_dir, scores):
    """Return a function that queries `typed`: rule-classified meters with model anomaly flags."""
    anomaly_ids = [row.meter_id for row in scores if row.is_anomaly]
    cte_sql = f"""SELECT *, list_contains({anomaly_ids}, meter_id) AS is_anomaly,
        if(rule_type = 'NORMAL' AND is_anomaly, 'ML_ANOMALY', rule_type) AS fraud_type FROM spec"""
    return lambda sql: query_spec(
        data_dir, "meters_typed_by_rule", f", typed AS ({cte_sql}) {sql}"
    )


def assert_near_percentile(estimate, sorted_values, quantile, tolerance):
    min_rank = bisect.bisect_left(sorted_values, estimate) + 1
    max_rank = bisect.bisect_right(sorted_values, estimate)
    rank_error = tolerance * len(sorted_values) + 1
    assert min_rank <= max_rank, "the estimate is none of the values"
    assert (
        min_rank - rank_error
        <= math.ceil(quantile * len(sorted_values))
        <= max_rank + rank_error
    )


def test_client_month_profile(spark, data_dir):
    groups = query_spec(
        data_dir,
        "registered_curves",
        """SELECT client_type, month(reading_date), count(DISTINCT meter_id), count(*),
               avg(consumption_kwh), stddev_samp(consumption_kwh), list_sort(list(consumption_kwh))
           FROM spec WHERE consumption_kwh > 0 GROUP BY ALL""",
    ).fetchall()
    profile = grid.client_month_profile(spark, data_dir).collect()
    assert_same_rows([row[:6] for row in profile], [group[:6] for group in groups])
    values_by_group = {group[:2]: group[6] for group in groups}
    for row in profile:
        for estimate, quantile in zip(row[6:], (0.1, 0.5, 0.9), strict=True):
            assert_near_percentile(estimate, values_by_group[row[:2]], quantile, 0.001)


def test_device_percentile_spread(spark, data_dir):
    devices = query_spec(
        data_dir,
        "measured_events",
        """SELECT device_kind, device_id, count(*), avg(v), list_sort(list(v))
           FROM (SELECT *, CASE WHEN device_kind = 'solar' AND irradiance > 200 THEN power_kw
                                WHEN device_kind = 'biogas' THEN methane_pct END AS v FROM spec)
           WHERE v IS NOT NULL GROUP BY ALL""",
    ).fetchall()
    spreads = device_percentile_spread(spark, data_dir).collect()
    assert_same_rows([row[:4] for row in spreads], [device[:4] for device in devices])
    values_by_device = {device[:2]: device[4] for device in devices}
    for row in spreads:
        for percentile in PERCENTILES:
            estimate = row[f"p{percentile:02}"]
            assert_near_percentile(
                estimate, values_by_device[row[:2]], percentile / 100, 0.01
            )
        expected_spread = (
            row.p90 - row.p10 if row.device_kind == "solar" else row.p95 - row.p05
        )
        assert row.spread == expected_spread


def test_active_device_counts_are_exact_at_low_cardinality(spark, data_dir):
    expected = query_spec(
        data_dir,
        "measured_events",
        """SELECT device_kind, time_bucket(INTERVAL 10 MINUTE, event_time), count(*),
                  max(event_time), count(DISTINCT device_id) FROM spec GROUP BY ALL""",
    )
    assert_same_rows(stream_active_devices(spark, data_dir), expected)


def test_flags_top_one_percent_of_meters_with_enough_readings(
    scores, over_typed_meters
):
    expected = over_typed_meters(
        "SELECT meter_id, avg_deviation_pct, zero_days FROM typed"
    )
    assert_same_rows([row[:3] for row in scores], expected)
    flagged = [row.anomaly_score for row in scores if row.is_anomaly]
    unflagged = [row.anomaly_score for row in scores if not row.is_anomaly]
    assert abs(len(flagged) - 0.01 * len(scores)) <= 1
    assert 0 < min(unflagged) and max(unflagged) < min(flagged) and max(flagged) < 1


def test_detection_rate(spark, data_dir, scores):
    anomaly_count = sum(row.is_anomaly for row in scores)
    expected = [(len(scores), anomaly_count, 100 * anomaly_count / len(scores))]
    assert_same_rows(grid.meter_detection_rate(spark, data_dir), expected)


def test_classifies_all_meters_and_stores_only_suspects(
    spark, data_dir, over_typed_meters, tmp_path
):
    classified_df = grid.fraud_suspect_typing(spark, data_dir, str(tmp_path))
    assert_same_rows(
        classified_df,
        over_typed_meters(f"SELECT {', '.join(classified_df.columns)} FROM typed"),
    )
    stored_df = Lakehouse(spark, str(tmp_path)).read(study.SUSPECTS)
    assert_same_rows(
        stored_df.select(*classified_df.columns),
        classified_df.filter("fraud_type <> 'NORMAL'"),
    )
    assert {"anomaly_score", "avg_expected_kwh"} <= set(stored_df.columns)


def test_suspect_summary(spark, data_dir, scores, over_typed_meters):
    score_by_meter = {row.meter_id: row.anomaly_score for row in scores}
    groups = over_typed_meters(
        """SELECT fraud_type, count(*), count(last_intervention), count(*) FILTER (is_anomaly),
                  avg(avg_deviation_pct), list(meter_id)
           FROM typed WHERE fraud_type <> 'NORMAL' GROUP BY ALL"""
    ).fetchall()
    expected = [
        (*row[:-1], sum(map(score_by_meter.get, row[-1])) / len(row[-1]))
        for row in groups
    ]
    assert_same_rows(grid.fraud_suspect_summary(spark, data_dir), expected)


def test_fraud_action_plan(spark, data_dir, over_typed_meters):
    groups = over_typed_meters("""SELECT fraud_type, count(*), count(last_intervention),
                  count(*) - count(last_intervention), avg(avg_deviation_pct),
                  13.5 * sum(avg_expected_kwh - avg_consumption_kwh),
                  54.75 * sum(avg_expected_kwh - avg_consumption_kwh)
           FROM typed WHERE fraud_type <> 'NORMAL' GROUP BY ALL""").fetchall()
    expected = [(*row, *FIELD_INTERVENTIONS[row[0]]) for row in groups]
    assert_same_rows(grid.fraud_action_plan(spark, data_dir), expected)


def test_work_orders(spark, data_dir, over_typed_meters):
    work_orders = over_typed_meters(
        """SELECT meter_id, substation_id, region_name, city, fraud_type,
                  greatest(54.75 * (avg_expected_kwh - avg_consumption_kwh), 0) AS gain,
                  row_number() OVER route, sum(gain) OVER route
           FROM typed LEFT JOIN substations USING (substation_id)
           WHERE fraud_type <> 'NORMAL' AND NOT already_investigated
           WINDOW route AS (PARTITION BY region_name ORDER BY round(gain, 6) DESC, meter_id)"""
    ).fetchall()
    expected = [
        (*row[:5], FIELD_INTERVENTIONS[row[4]][1], *row[5:]) for row in work_orders
    ]
    assert_same_rows(grid.fraud_work_orders(spark, data_dir), expected)
    assert expected


def test_executive_summary(spark, data_dir, over_typed_meters):
    def query_totals(meter_filter, count_filter):
        return over_typed_meters(f"""SELECT count(*) FILTER ({count_filter}),
                       coalesce(54.75 * sum(avg_expected_kwh - avg_consumption_kwh), 0)
                FROM typed WHERE {meter_filter}""").fetchall()[0]

    suspect_totals = query_totals("fraud_type <> 'NORMAL'", "NOT already_investigated")
    rule_totals = query_totals("rule_type <> 'NORMAL'", "NOT already_investigated")
    faulty_totals = query_totals("rule_type = 'METER_FAULTY'", "true")
    repair_totals = query_spec(
        data_dir,
        "network_action_plan",
        "SELECT count(*), coalesce(sum(annual_loss_eur), 0) FROM spec",
    ).fetchall()[0]
    expected = [
        (
            "Fraudes et sous-comptage",
            "Equipes anti-fraude",
            *suspect_totals,
            *rule_totals,
        ),
        (
            "Pertes techniques reseau",
            "Equipes maintenance reseau",
            *repair_totals,
            *repair_totals,
        ),
        (
            "Compteurs defaillants",
            "Techniciens metrologie",
            *faulty_totals,
            *faulty_totals,
        ),
    ]
    assert_same_rows(grid.grid_loss_study_run(spark, data_dir), expected)


def test_usage_clusters(spark, data_dir):
    expected_features = query_spec(
        data_dir,
        "meter_deviation_profiles",
        """SELECT meter_id, avg_consumption_kwh / avg_expected_kwh,
                  coalesce((SELECT avg(consumption_kwh) FROM load_curves AS curves
                            WHERE curves.meter_id = spec.meter_id AND isodow(reading_date) >= 6
                              AND NOT isnan(consumption_kwh)) / avg_consumption_kwh, 1)
           FROM spec
           WHERE reading_count > 30 AND avg_consumption_kwh > 0 AND avg_expected_kwh > 0""",
    )
    meters = grid.meter_usage_clusters(spark, data_dir).collect()
    assert_same_rows([row[:3] for row in meters], expected_features)
    points = np.array([row[1:3] for row in meters])
    labels = np.array([row.cluster_id for row in meters])
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert np.allclose([row[4:] for row in meters], centroids[labels])
    nearest_cluster = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_cluster == labels).mean() >= 0.99
