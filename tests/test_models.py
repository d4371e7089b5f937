"""Test fitted models against reference computations or synthetic data with known ground truth."""

import math
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sin, sqrt, when

from tests import planted_faults
from tests.support import assert_matches_spec, assert_same_rows, table
from wattmill.catalog import JOBS
from wattmill.functions.times import DAY, HOUR
from wattmill.operators.changes import detect_downward_change_point
from wattmill.operators.clustering import with_clusters
from wattmill.operators.isolation_forest import fit_forest, with_isolation_score
from wattmill.operators.regression import LinearModel, fit_ridge
from wattmill.plans.grid import drift, validation
from wattmill.plans.landing import factory, failures
from wattmill.sources.tables import read_table, read_tables

NEW_YEAR = date(2025, 1, 1)


def make_points_df(spark, points):
    rows = [(n, *map(float, point)) for n, point in enumerate(points)]
    return spark.createDataFrame(rows, "id int, x double, y double")


def test_ridge_solves_normal_equations_with_constant_and_collinear_features(spark):
    rng = np.random.default_rng(1)
    a = rng.normal(100, 5, 300)
    b = rng.normal(0, 0.1, 300)
    x = np.column_stack([a, b, 2 * a])
    y = 3 + 0.2 * a - 4 * b + rng.normal(0, 0.1, 300)
    covariance = np.cov(np.column_stack([x, y]).T, bias=True)
    penalty = 0.01 / y.std() * np.diag(x.var(axis=0))
    weights = np.linalg.solve(covariance[:3, :3] + penalty, covariance[:3, 3])

    df = spark.createDataFrame(
        np.column_stack([x, y]).tolist(), ["a", "b", "twin", "y"]
    )
    model = fit_ridge(
        df.withColumn("flat", lit(0.1)), ["a", "b", "twin", "flat"], "y", 0.01
    )
    assert list(model.weights.values()) == pytest.approx([*weights, 0], rel=1e-8)
    assert model.intercept == pytest.approx(
        y.mean() - x.mean(axis=0) @ weights, rel=1e-8
    )
    assert LinearModel.from_table(model.to_table(spark)) == model


def test_ridge_handles_constant_target_and_empty_input(spark):
    df = make_points_df(spark, [(n, 0.5) for n in range(5)])
    assert fit_ridge(df, ["x"], "y", 0.01) == LinearModel(0.5, {"x": 0})
    assert fit_ridge(df.limit(0), ["x"], "y", 0.01).intercept is None


def forest_scores(df):
    features = [col("x"), col("y")]
    scored_df = with_isolation_score(
        df, "score", features, fit_forest(df, "id", features)
    )
    return np.array([row.score for row in scored_df.orderBy("id").collect()])


def reference_scores(points, num_trees):
    """Compute isolation forest scores recursively, independent of the library's array layout."""
    rng = np.random.default_rng(9)
    sample_size = min(256, len(points))

    def average_path_length(n):
        return 2 * sum(1 / k for k in range(1, n)) - 2 * (n - 1) / n

    def compute_path_lengths(sample, queries, depth):
        varying_columns = [
            c for c in range(sample.shape[1]) if np.ptp(sample[:, c]) > 0
        ]
        if depth >= math.log2(sample_size) or not varying_columns:
            return depth + average_path_length(len(sample))
        column = rng.choice(varying_columns)
        threshold = rng.uniform(sample[:, column].min(), sample[:, column].max())
        result = np.empty(len(queries))
        is_left = queries[:, column] < threshold
        result[is_left] = compute_path_lengths(
            sample[sample[:, column] < threshold], queries[is_left], depth + 1
        )
        result[~is_left] = compute_path_lengths(
            sample[sample[:, column] >= threshold], queries[~is_left], depth + 1
        )
        return result

    lengths = [
        compute_path_lengths(rng.choice(points, sample_size, replace=False), points, 0)
        for _ in range(num_trees)
    ]
    return 2 ** (-np.mean(lengths, axis=0) / average_path_length(sample_size))


@pytest.mark.parametrize("ordinary", [60, 3000])
def test_forest_matches_reference_and_detects_injected_outliers(spark, ordinary):
    inliers = np.random.default_rng(2).normal(size=(ordinary, 2))
    points = np.vstack([[(9, 9), (-8, 10)], [(0.5, 0.5)] * (ordinary // 2), inliers])
    scores = forest_scores(make_points_df(spark, points))
    assert np.abs(scores - reference_scores(points, 400)).max() < 0.06
    assert set(np.argsort(scores)[-2:]) == {0, 1}
    assert len(set(scores[2 : 2 + ordinary // 2])) == 1


def test_forest_does_not_depend_on_partitioning(spark):
    df = spark.range(40_000).select("id", sin("id").alias("x"), sqrt("id").alias("y"))
    assert (forest_scores(df) == forest_scores(df.repartition(3))).all()


@pytest.mark.parametrize("count", [1, 2, 40])
def test_identical_rows_get_neutral_score(spark, count):
    assert forest_scores(make_points_df(spark, [(1, 1)] * count)) == pytest.approx(
        [0.5] * count
    )


@pytest.mark.parametrize("seed", [0, 1])
def test_clustering_converges_and_does_not_depend_on_partitioning(spark, seed):
    random_points = np.random.default_rng(3).lognormal(size=(600, 2))
    points = np.vstack([random_points, [(1, 1)] * 300, [(500, 2)]])
    df = make_points_df(spark, points)
    clustered_df = with_clusters(df, ["x", "y"], 4, seed=seed)
    result = clustered_df.orderBy("id").collect()

    labels = np.array([row.cluster_id for row in result])
    assert set(labels) == {0, 1, 2, 3}
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(4)])
    assert np.allclose([row.centre for row in result], centroids[labels])
    nearest_labels = np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
    assert (nearest_labels == labels).mean() >= 0.995
    repartitioned_df = with_clusters(df.repartition(3), ["x", "y"], 4, seed=seed)
    assert_same_rows(
        repartitioned_df.select("id", "cluster_id"),
        clustered_df.select("id", "cluster_id"),
    )


def test_single_outlier_in_large_dataset_gets_own_cluster(spark):
    x_expr = "CASE WHEN id = 77 THEN 1e4 ELSE sin(id) END AS x"
    df = spark.range(50_000).selectExpr(
        "id", x_expr, "cos(3 * id) + 10 * (id % 2) AS y"
    )
    sizes_df = with_clusters(df, ["x", "y"], 3).groupBy("cluster_id").count()
    assert sorted(size for _, size in sizes_df.collect()) == [1, 24_999, 25_000]


@pytest.mark.parametrize("distinct", [1, 3, 4])
def test_cluster_count_does_not_exceed_distinct_points(spark, distinct):
    df = make_points_df(spark, [(n % distinct, 0.1) for n in range(40)])
    clustered_df = with_clusters(df, ["x", "y"], 4)
    assert {row.cluster_id for row in clustered_df.collect()} == set(range(distinct))


@pytest.mark.parametrize("finite", [0, 20])
def test_non_finite_or_overflowing_points_get_null_cluster_id(spark, finite):
    invalid_points = [(math.inf, 0), (1, math.nan), (1e300, -1e300)]
    df = make_points_df(spark, invalid_points + [(n, n % 3) for n in range(finite)])
    labels = [
        row.cluster_id
        for row in with_clusters(df, ["x", "y"], 4).orderBy("id").collect()
    ]
    assert labels[:3] == [None] * 3
    assert set(labels[3:]) == set(range(min(finite, 4)))


def test_downward_change_point_minimises_squared_error(spark):
    rng = np.random.default_rng(4)
    rows = [("short", 0, 1.0)]
    expected = []
    for key, size in {"long": 200, None: 30, "just enough": 6}.items():
        values = rng.normal(size=size) - 3 * (np.arange(size) >= size // 3)
        errors = [
            split * values[:split].var() + (size - split) * values[split:].var()
            for split in range(1, size)
        ]
        split = 3 + int(np.argmin(errors[2:-2]))
        expected.append(
            (
                key,
                2 * split,
                split,
                size - split,
                values[:split].mean(),
                values[split:].mean(),
            )
        )
        rows += [(key, 2 * n, value) for n, value in enumerate(values.tolist())] + [
            (key, 5, None)
        ]
    series_df = spark.createDataFrame(rows, "key string, at int, value double")
    assert_same_rows(
        detect_downward_change_point(series_df, ["key"], "at", "value", min_rows=3),
        expected,
    )


def make_household_consumption(spark, anomalies):
    """Generate 90 days of readings for 60 households whose consumption halves towards spring.

    `anomalies` maps meter IDs to functions that modify or drop daily readings.
    """
    rng, readings = np.random.default_rng(5), []
    meter_ids = [*anomalies, *map(str, range(60 - len(anomalies)))]
    columns = ("meter_id", "reading_date", "consumption_kwh", "voltage_avg_v")
    for meter_id in meter_ids:
        for day in range(90):
            kwh = (20 - day / 9) * rng.uniform(0.9, 1.1)
            volts = rng.normal(230, 1)
            reading = anomalies.get(meter_id, lambda _, *values: values)(
                day, kwh, volts
            )
            if reading:
                readings.append(
                    dict(zip(columns, (meter_id, NEW_YEAR + day * DAY, *reading)))
                )
    meters_df = table(
        spark, "meters", [{"meter_id": meter_id} for meter_id in meter_ids]
    )
    return table(spark, "load_curves", readings), meters_df


def test_detects_tampering_date_and_ignores_seasonality(spark):
    anomalies = {
        "bypassed": lambda day, kwh, volts: (kwh if day < 70 else 0.3 * kwh, volts),
        "vacant": lambda day, kwh, volts: (0.0, volts),
    }
    drops_df = drift.detect_consumption_drops(
        *make_household_consumption(spark, anomalies)
    )
    [drop] = drops_df.where("is_suspicious").collect()
    assert (drop.meter_id, drop.fall_date) == ("bypassed", NEW_YEAR + 70 * DAY)
    assert drop.fall_pct == pytest.approx(70, abs=2)


def test_no_drop_detected_for_increasing_consumption(spark):
    anomalies = {"rising": lambda day, kwh, volts: (kwh * (1 + day / 10), volts)}
    drops_df = drift.detect_consumption_drops(
        *make_household_consumption(spark, anomalies)
    )
    assert_same_rows(
        drops_df.where("meter_id = 'rising'"), [("rising", *[None] * 6, False)]
    )


def test_injected_faults_are_detected_and_every_meter_is_counted(spark, sample_root):
    curves_df, meters_df = read_tables(
        spark, str(sample_root / "sf0.1"), "load_curves", "meters"
    )
    labels_df = meters_df.select(
        "meter_id", planted_faults.injected_fault_label().alias("label")
    )
    confusion_matrix = validation.validate_on_labels(
        planted_faults.inject_faults(curves_df), meters_df, labels_df
    )
    confusion_matrix = confusion_matrix.collect()
    assert sum(row.meter_count for row in confusion_matrix) == meters_df.count()
    for label in planted_faults.RECORDED_FRACTION_BY_FAULT:
        counts_by_type = {
            row.fraud_type: row.meter_count
            for row in confusion_matrix
            if row.label == label
        }
        counts_by_type.pop("UNJUDGED", None)
        assert counts_by_type[label] > 0.8 * sum(counts_by_type.values())


def test_every_audited_meter_is_counted_under_its_label(spark, sample):
    actual_df = (
        JOBS["fraud_label_validation"](spark, sample)
        .groupBy("label")
        .sum("meter_count")
    )
    expected_df = (
        read_table(spark, sample, "meter_labels").dropna().groupBy("true_label").count()
    )
    assert_same_rows(actual_df, expected_df)


def test_failure_risk_is_calibrated_and_labels_match_spec(
    spark, sample_root, lakehouse
):
    data_dir = str(sample_root / "sf0.1")
    risks_df = JOBS["sensor_failure_risk"](spark, data_dir, lakehouse.root.location)
    assert_matches_spec(risks_df.drop("failure_risk"), data_dir, "sensor_hour_outcomes")

    def compute_log_losses(split_name):
        pdf = risks_df.where(col("split_name") == split_name).toPandas()
        likelihoods = [
            np.where(pdf.fails_next, risk, 1 - risk)
            for risk in (pdf.failure_risk, base_rate)
        ]
        return [-np.log(probability).mean() for probability in likelihoods]

    train_df = risks_df.where("split_name = 'train'")
    base_rate, mean_risk = train_df.selectExpr(
        "avg(int(fails_next))", "avg(failure_risk)"
    ).first()
    model_loss, baseline_loss = compute_log_losses("train")
    assert (
        mean_risk == pytest.approx(base_rate, rel=0.01) and model_loss < baseline_loss
    )
    report = lakehouse.read("audit.sensor_failure_model").first()
    assert [report.model_log_loss, report.constant_log_loss] == pytest.approx(
        compute_log_losses("test")
    )


def test_failure_risk_learns_predictive_feature_from_training_split_only(spark):
    def predict_risk(failure_condition):
        hourly_df = spark.range(2000).selectExpr(
            "id",
            "string(id % 20) AS sensor_id",
            "timestamp_seconds(id DIV 20 * 3600) AS read_at",
        )
        constant_columns = [
            "consumption_kwh",
            "voltage_v",
            "frequency_hz",
            "power_factor",
        ]
        readings_df = hourly_df.withColumns(
            dict.fromkeys(constant_columns, lit(1.0))
        ).selectExpr(
            "*",
            "if(hash(id) % 9 = 0, 80D, 20D) AS temperature_c",
            "'fair' AS signal_quality",
        )
        incident_exprs = ["sensor_id", "read_at + INTERVAL 1 HOUR AS raised_at"]
        return failures.failure_risk(
            readings_df,
            readings_df.where(failure_condition).selectExpr(*incident_exprs),
        )

    report = failures.evaluate(predict_risk("temperature_c > 50")).first()
    assert report.model_log_loss < report.constant_log_loss / 3
    holdout_failures_df = predict_risk("temperature_c > 50 AND id >= 1600")
    assert_same_rows(holdout_failures_df.select("failure_risk").distinct(), [(0.0,)])


def test_fraud_detection_matches_ground_truth_labels(spark):
    anomalies = {
        "FRAUD_ACTIVE": lambda day, kwh, volts: (0.2 * kwh, volts),
        "ZERO_CONSUMPTION": lambda day, kwh, volts: (0.0, volts),
        "METER_FAULTY": lambda day, kwh, volts: (kwh, volts + 20 * (day % 2)),
        "UNJUDGED": lambda day, kwh, volts: (None, volts) if day < 30 else None,
    }
    curves_df, meters_df = make_household_consumption(spark, anomalies)
    label = when(col("meter_id").isin(*anomalies), col("meter_id")).otherwise("NORMAL")
    confusion_df = validation.validate_on_labels(
        curves_df, meters_df, meters_df.withColumn("label", label)
    )
    expected_anomalies = [(name, name, 1, 100.0) for name in anomalies]
    assert_same_rows(
        confusion_df.drop("flagged_by_model"),
        [*expected_anomalies, ("NORMAL", "NORMAL", 56, 100.0)],
    )


def test_power_curve_predicts_holdout_hours_without_leakage(spark):
    rng = np.random.default_rng(6)
    hourly_rows = [
        (
            n,
            "T",
            datetime(2025, 1, 1) + n * HOUR,
            wind_speed,
            min(wind_speed, 12) ** 3 / 20 + rng.random(),
        )
        for n, wind_speed in enumerate(rng.uniform(0, 30, 1000).tolist())
    ]
    invalid_rows = [
        (-1, None, None, 5.0, 1e6),
        (-2, "T", hourly_rows[0][2], None, 1e6),
        (*hourly_rows[0][:4], -1e6),
    ]
    columns = ["line_id", "turbine_id", "read_at", "wind_speed_ms", "production_kwh"]
    readings_df = spark.createDataFrame(hourly_rows + invalid_rows, columns)
    forecast_df = factory.wind_forecast(readings_df)
    assert sorted(row.line_id for row in forecast_df.collect()) == list(
        range(800, 1000)
    )
    assert (
        forecast_df.selectExpr(
            "avg(pow(error_kwh, 2)) / var_pop(production_kwh)"
        ).first()[0]
        < 0.01
    )

    doubled_holdout = col("production_kwh") * when(col("line_id") >= 800, 2).otherwise(
        1
    )
    rerun_df = factory.wind_forecast(
        readings_df.withColumn("production_kwh", doubled_holdout)
    )
    assert_same_rows(
        *[df.select("line_id", "predicted_kwh") for df in (rerun_df, forecast_df)]
    )
