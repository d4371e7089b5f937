"""Test distributed operators against plain Python, with a third or more of the rows on one key."""

import random
import statistics
from datetime import datetime, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import asc, asc_nulls_last, col, desc, expr, lit

from tests.support import assert_same_rows, physical_plan, settings
from wattmill.functions.times import HOUR, MINUTE
from wattmill.operators import ordering
from wattmill.operators.lookups import join_dimension, prefilter_by_keys
from wattmill.operators.neighbours import with_neighbours
from wattmill.operators.rolling import with_trailing_moments
from wattmill.plans.consumption.hourly import with_maintenance

START = datetime(2025, 1, 1)


@pytest.fixture(autouse=True)
def many_slices(spark):
    """Prevent AQE from coalescing these small inputs into a single partition."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture
def rows():
    rng = random.Random(3)
    keys = ["hot"] * 4 + ["a", "b", None]
    values = [None, 0.0, -2.5, 7.0, 7.0, 7.0, *[rng.random() for _ in range(6)]]
    skewed_rows = [(n, rng.choice(keys), rng.choice(values)) for n in range(400)]
    return [*skewed_rows, (400, "single", 1.0), (401, "unmeasured", None)]


@pytest.fixture
def frame(spark, rows):
    return spark.createDataFrame(rows, "id int, key string, value double")


def group_by_key(rows):
    sorted_rows = sorted(rows, key=lambda row: str(row[1]))
    return [list(group) for _, group in groupby(sorted_rows, key=lambda row: row[1])]


def test_hot_key_is_spread_across_partitions(frame):
    sizes_df = (
        ordering.with_range_slices(frame, ["key"], ["id"])
        .groupBy(ordering.SLICE_COLUMN)
        .count()
    )
    assert max(row["count"] for row in sizes_df.collect()) < frame.count() / 4


@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_continue_across_partitions(frame, rows, keys):
    expected = []
    for group in group_by_key(rows) if keys else [rows]:
        total = 0.0
        for position, row in enumerate(sorted(group, reverse=True), start=1):
            total += row[2] or 0
            expected.append((*row, position, total))
    amounts = {"position": lit(1), "total": col("value")}
    order_by = [ordering.greatest_first(col("id"))]
    assert_same_rows(
        ordering.with_running_totals(frame, order_by, amounts, keys), expected
    )


@pytest.mark.parametrize(
    ("direction", "in_spark"),
    [
        (ordering.greatest_first, desc),
        (ordering.nulls_last, asc_nulls_last),
        (lit, asc),
    ],
)
def test_row_numbers_match_spark_sort_order_for_special_floats(
    spark, direction, in_spark
):
    values = [None, *map(float, ("nan", "inf", "-inf", "0", "-0", "1.5", "-1.5"))] * 5
    df = spark.createDataFrame(enumerate(values), "id int, value double")
    numbered_df = ordering.with_running_totals(
        df, [direction(col("value")), "id"], {"n": lit(1)}
    )
    sorted_rows = df.orderBy(in_spark("value"), "id").collect()
    assert_same_rows(
        numbered_df.select("n", "id"),
        enumerate((row.id for row in sorted_rows), start=1),
    )


def test_running_totals_shuffle_rows_once_with_thousands_of_partitions(spark, frame):
    with settings(spark, {"spark.sql.shuffle.partitions": "8000"}):
        plan = physical_plan(
            ordering.with_running_totals(frame, ["id"], {"n": lit(1)}, ["key"])
        )
    rows_plan, _, subtotals_plan = plan.partition("BroadcastExchange")
    assert rows_plan.count("Exchange") == 1 and "partial_sum" in subtotals_plan
    assert "from_json" not in plan and "JsonToStructs" not in plan


@pytest.mark.parametrize("keys", [["key"], []])
def test_ties_share_rank_and_nulls_are_unranked(frame, rows, keys):
    def compute_rank(value, group):
        scores = [other[2] for other in group if other[2] is not None]
        return None if value is None else 1 + sum(score > value for score in scores)

    expected = [
        (*row, compute_rank(row[2], group))
        for group in (group_by_key(rows) if keys else [rows])
        for row in group
    ]
    assert_same_rows(ordering.with_rank(frame, "rank", col("value"), keys), expected)


def test_lower_median_is_exact(frame, rows):
    non_null_groups = group_by_key([row for row in rows if row[2] is not None])
    expected = [
        (g[0][1], statistics.median_low(row[2] for row in g)) for g in non_null_groups
    ]
    assert_same_rows(ordering.lower_median(frame, ["key"], "value", "median"), expected)


def test_last_per_key_and_top_n_per_group(frame, rows):
    assert_same_rows(
        ordering.last_per_key(frame, ["key"], ["id"]), map(max, group_by_key(rows))
    )
    expected = [
        (*row, n)
        for g in group_by_key(rows)
        for n, row in enumerate(sorted(g)[:2], start=1)
    ]
    assert_same_rows(ordering.top_n_per_group(frame, "n", ["id"], 2, ["key"]), expected)


@pytest.mark.parametrize("max_slice_rows", [1000, 10])
def test_lag_and_lead_handle_slice_boundaries_gaps_and_duplicate_timestamps(
    spark, rows, max_slice_rows
):
    rng = random.Random(4)
    timestamped_rows = [
        (*row, START + MINUTE * rng.choice([77, rng.randrange(600)])) for row in rows
    ]
    expected = []
    for group in group_by_key(timestamped_rows):
        series = sorted(group, key=lambda row: (row[3], row[0]))
        values = [None, *[row[2] for row in series], None]
        expected += [(*row, values[n], values[n + 2]) for n, row in enumerate(series)]
    df = spark.createDataFrame(
        timestamped_rows, "id int, key string, value double, at timestamp"
    )
    result_df = with_neighbours(
        df, ["key"], "at", ["value"], 20 * MINUTE, "id", max_slice_rows
    )
    assert_same_rows(result_df, expected)


def test_trailing_moments_match_brute_force_for_every_window(spark, rows):
    shifted_rows = [(n - 200, key, value) for n, key, value in rows]
    expected = []
    for group in group_by_key(shifted_rows):
        for row in group:
            window_values = [
                v for n, _, v in group if row[0] - 12 <= n <= row[0] and v is not None
            ]
            mean = statistics.fmean(window_values) if window_values else None
            expected.append(
                (
                    *row,
                    mean,
                    statistics.stdev(window_values) if len(window_values) > 1 else None,
                )
            )
    df = spark.createDataFrame(shifted_rows, "id int, key string, value double")
    moments_df = with_trailing_moments(
        df, ["key"], col("id"), 12, {"v": col("value")}, 10
    )
    assert_same_rows(moments_df, expected)


def test_large_values_outside_window_do_not_affect_moments(spark):
    series = {"calmed": expr("if(id < 400, 1e9 * (id % 7), 0.1D)"), "flat": lit(0.1)}
    moments_df = with_trailing_moments(
        spark.range(500), [], col("id"), 24, series, bound=6e9
    )
    for row in moments_df.filter("id >= 424").collect():
        assert row.calmed_mean == row.flat_mean
        assert row.calmed_stddev == row.flat_stddev < 1e-16


def test_small_variance_stays_precise_after_long_high_variance_history(spark):
    level = expr("if(id < 400000, 9.999D * (id % 2), 8D + 2e-6D * (id % 3 - 1))")
    hourly_df = spark.range(400_200).withColumn("level", level)
    moments_df = with_trailing_moments(
        hourly_df, [], col("id"), 168, {"v": col("level")}, bound=10
    )
    window_rows = moments_df.orderBy(desc("id")).take(169)
    levels = [row.level for row in window_rows]
    assert window_rows[0].v_mean == pytest.approx(
        statistics.fmean(levels), rel=1e-15, abs=0
    )
    assert window_rows[0].v_stddev == pytest.approx(
        statistics.stdev(levels), rel=1e-12, abs=0
    )


def test_rejects_window_size_that_would_overflow(spark):
    with pytest.raises(ValueError, match="summed exactly"):
        with_trailing_moments(
            spark.range(1), [], col("id"), 20_000, {"v": lit(1.0)}, bound=1
        )


def test_maintenance_flag_handles_overlapping_reversed_and_open_ended_intervals(spark):
    rng = random.Random(5)
    site_hours = [
        (key, START + n * HOUR)
        for key in "abc"
        for n in range(100)
        if rng.random() < 0.8
    ]
    intervals = [
        ("c", START + 90 * HOUR, datetime(9000, 1, 1)),
        ("unknown", START, START + HOUR),
    ]
    for _ in range(30):
        start = START + 30 * MINUTE * rng.randrange(-10, 200)
        duration = rng.choice(
            [None, -HOUR, timedelta(0), 20 * MINUTE, 90 * MINUTE, 9 * HOUR]
        )
        intervals.append(
            (rng.choice("aab"), start, None if duration is None else start + duration)
        )
    expected = [
        (
            key,
            hour,
            any(
                k == key and end and start <= hour <= end for k, start, end in intervals
            ),
        )
        for key, hour in site_hours
    ]
    flagged_df = with_maintenance(
        spark.createDataFrame(site_hours, "site_id string, hour_start timestamp"),
        spark.createDataFrame(intervals * 2, ["site_id", "start_time", "end_time"]),
    )
    assert_same_rows(
        flagged_df.select("site_id", "hour_start", "in_maintenance"), expected
    )


@pytest.mark.parametrize(("max_bytes", "broadcast"), [(10**6, True), (10, False)])
def test_dimension_is_broadcast_only_within_size_limit(
    spark, frame, rows, max_bytes, broadcast
):
    dimension_df = spark.createDataFrame(
        [("hot", 1), ("a", 2), ("idle", 3)], "key string, size int"
    )
    sizes = {"hot": 1, "a": 2}
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_dimension(frame, dimension_df, "key", "id", max_bytes)
        assert_same_rows(
            joined_df, [(k, n, v, sizes[k]) for n, k, v in rows if k in sizes]
        )
        assert ("Broadcast" in physical_plan(joined_df)) == broadcast


@pytest.mark.parametrize("max_bytes", [10**6, 10])
def test_left_join_keeps_unmatched_facts_with_either_join_strategy(
    spark, frame, rows, max_bytes
):
    dimension_df = spark.createDataFrame(
        [("hot", 1), ("idle", 3)], "key string, size int"
    )
    joined_df = join_dimension(frame, dimension_df, "key", "id", max_bytes, how="left")
    assert_same_rows(
        joined_df, [(k, n, v, 1 if k == "hot" else None) for n, k, v in rows]
    )


def test_facts_are_prefiltered_only_when_keys_fit_broadcast_limit(spark, frame, rows):
    keys_df = spark.createDataFrame([("a",), ("a",), ("idle",)], "key string")
    filtered_df = prefilter_by_keys(frame, keys_df, "key").select(*frame.columns)
    assert_same_rows(filtered_df, [row for row in rows if row[1] == "a"])
    assert prefilter_by_keys(frame, keys_df, "key", max_broadcast_bytes=10) is frame
