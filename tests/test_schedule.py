"""Tests that the flexibility schedule satisfies all constraints and maximises gain."""

import random
from collections import defaultdict
from datetime import datetime
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from tests.support import assert_same_rows, query_spec, table
from wattmill.functions.times import HOUR
from wattmill.plans.flexibility import jobs, schedule

MONDAY = datetime(2025, 1, 6)
BATTERY_HOURS_SCHEMA = """battery_id string, site_id string, hour_start timestamp, avg_soc_pct double,
    peak_power_mw double, price_eur_mwh double, in_maintenance boolean"""
SITE_HOURS_SCHEMA = """site_id string, hour_start timestamp, price_eur_mwh double, in_maintenance boolean,
    curtailment_potential_mw double, potential_gain_eur double"""


def test_battery_plan_matches_brute_force_optimum(spark):
    model = schedule.BatteryModel(5, 0.9, min_soc_pct=20, max_soc_pct=60, step_pct=10)
    rng, rows, best_gains = random.Random(6), [], {}
    for battery in map(str, range(25)):
        soc, prices = rng.choice([3.0, 31.0, 44.0, 99.0]), []
        for hour in range(rng.randint(1, 7)):
            price = rng.choice(
                [None, -40.0, 0.0, 50.0, 50.0, 120.0, 400.0, rng.random()]
            )
            in_maintenance = rng.random() < 0.1
            rows.append(
                (
                    battery,
                    "S",
                    MONDAY + hour * HOUR,
                    soc + hour,
                    2.0,
                    price,
                    in_maintenance,
                )
            )
            prices += [] if in_maintenance or price is None else [price]
        initial_soc = min(max(round(soc, -1), 20), 60)
        for soc_path in (
            product(range(20, 61, 10), repeat=len(prices) - 1) if prices else ()
        ):
            flows_mwh = [
                (a - b) / 10 for a, b in pairwise([initial_soc, *soc_path, initial_soc])
            ]
            if all(abs(mwh) <= 2 for mwh in flows_mwh):
                gain = sum(
                    p * (mwh * 0.9 if mwh > 0 else mwh / 0.9)
                    for p, mwh in zip(prices, flows_mwh)
                )
                best_gains[battery] = max(best_gains.get(battery, gain), gain)

    plan_df = schedule.plan_batteries(
        spark.createDataFrame(rows, BATTERY_HOURS_SCHEMA), model
    )
    assert dict(plan_df.groupBy("asset_id").sum("gain_eur").collect()) == pytest.approx(
        best_gains
    )


def test_battery_plan_holds_at_flat_price_and_skips_batteries_without_power(spark):
    rows = [
        (battery, "S", MONDAY + hour * HOUR, None, power, 80.0, False)
        for battery, power in {"flat": 1.0, "unknown": None, "dead": 0.0}.items()
        for hour in range(-5, 5)
    ]
    plan_rows = schedule.plan_batteries(
        spark.createDataFrame(rows, BATTERY_HOURS_SCHEMA)
    ).collect()
    assert [(row.asset_id, row.action, row.soc_pct) for row in plan_rows] == [
        ("flat", "hold", 20)
    ] * 10


def test_curtailment_selects_most_profitable_eligible_hours_per_day(spark):
    rng = random.Random(8)
    rows = [
        {
            "site_id": "S",
            "hour_start": MONDAY + hour * HOUR,
            "in_maintenance": rng.random() < 0.3,
            "potential_gain_eur": rng.choice([0.0, 5.0, 100 * rng.random()]),
        }
        for hour in range(0, 52, 2)
    ]
    gains_by_day = defaultdict(list)
    for row in rows:
        if not row["in_maintenance"]:
            gains_by_day[row["hour_start"].date()].append(row["potential_gain_eur"])
    best_gain = sum(
        max(map(sum, combinations(g, min(3, len(g))))) for g in gains_by_day.values()
    )
    curtailments = schedule.plan_curtailments(
        table(spark, SITE_HOURS_SCHEMA, rows), max_hours_per_day=3
    ).collect()
    assert sum(row.gain_eur for row in curtailments) == pytest.approx(best_gain)


@pytest.mark.parametrize("tables", ["sample", "rough_sample"])
def test_portfolio_plan_satisfies_all_constraints(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    plan_df = jobs.flexibility_schedule_optimisation(
        spark, data_dir, max_cut_hours_per_day=4
    )
    maintenance_events = query_spec(
        data_dir, "hourly_prices", "FROM maintenance_events"
    ).fetchall()
    prices = {
        row[0]: row[1] for row in query_spec(data_dir, "hourly_prices").fetchall()
    }
    curtailment_gains = defaultdict(list)
    rows_by_battery = defaultdict(list)
    for row in plan_df.orderBy("hour_start").collect():
        assert row.price_eur_mwh == pytest.approx(prices[row.hour_start])
        assert not any(
            site == row.site_id and end and start <= row.hour_start <= end
            for site, start, end, *_ in maintenance_events
        )
        if row.lever == "curtailment":
            curtailment_gains[row.site_id, row.hour_start.date()].append(row.gain_eur)
        else:
            rows_by_battery[row.asset_id, row.site_id].append(row)

    assert curtailment_gains and all(
        len(gains) <= 4 and min(gains) > 0 for gains in curtailment_gains.values()
    )
    assert sum(row.gain_eur for rows in rows_by_battery.values() for row in rows) > 0
    for rows in rows_by_battery.values():
        soc_levels = [rows[-1].soc_pct, *[row.soc_pct for row in rows]]
        assert all(20 <= soc <= 90 for soc in soc_levels)
        for row, (before, after) in zip(rows, pairwise(soc_levels), strict=True):
            assert abs(after - before) <= 25
            assert (row.energy_mwh > 0, row.energy_mwh < 0) == (
                after < before,
                after > before,
            )
            assert row.gain_eur == pytest.approx(row.energy_mwh * row.price_eur_mwh)


def test_all_profitable_hours_are_curtailed_by_default(spark, sample):
    profitable_hours_sql = """SELECT site_id, hour_start,
               0.3 * avg_mw * (price_eur_mwh - curtailment_price_eur_mwh) AS gain
        FROM spec JOIN sites USING (site_id)
        WHERE flexible AND NOT in_maintenance AND round(avg_mw, 9) > 0.5 AND gain > 0"""
    curtailments_df = jobs.flexibility_schedule_optimisation(spark, sample).filter(
        "action = 'cut'"
    )
    expected = query_spec(sample, "demand_response_hourly", profitable_hours_sql)
    assert_same_rows(
        curtailments_df.select("site_id", "hour_start", "gain_eur"), expected
    )


def test_battery_arbitrage_spans_week_boundary(spark):
    prices = {MONDAY - HOUR: 10.0, MONDAY: 400.0}
    rows = [("B", "S", hour, 20.0, 1.0, price, False) for hour, price in prices.items()]
    plan_df = schedule.plan_batteries(spark.createDataFrame(rows, BATTERY_HOURS_SCHEMA))
    expected = [("charge", 45.0, -10 / 0.95), ("discharge", 20.0, 400 * 0.95)]
    assert_same_rows(plan_df.select("action", "soc_pct", "gain_eur"), expected)


def test_registered_battery_respects_grid_side_power_limit(spark):
    prices = [10.0, 11.0, 400.0, 30.0]
    rows = [
        ("B", "S", MONDAY + n * HOUR, 20.0, 9.0, p, False) for n, p in enumerate(prices)
    ]
    ratings = {"capacity_mwh": 10.0, "rated_power_mw": 2.0, "efficiency_pct": 50.0}
    assets_df = table(
        spark, "flex_assets", [{"asset_id": "B", "asset_kind": "battery", **ratings}]
    )
    plan_df = schedule.plan_batteries(
        spark.createDataFrame(rows, BATTERY_HOURS_SCHEMA), assets=assets_df
    )
    expected = [(-2.0, 30.0), (-2.0, 40.0), (1.0, 20.0), (0.0, 20.0)]
    assert_same_rows(plan_df.select("energy_mwh", "soc_pct"), expected)


@pytest.mark.parametrize("longest", [0, 1, 2, 5, 9])
def test_duration_limited_curtailment_matches_brute_force_optimum(longest):
    for gains in np.random.default_rng(longest).random((20, 8)):
        masks = ["".join(bits) for bits in product("01", repeat=8)]
        feasible_gains = {
            mask: gains @ [*map(int, mask)]
            for mask in masks
            if "1" * (longest + 1) not in mask
        }
        selected_mask = "".join(
            str(int(is_curtailed))
            for is_curtailed in schedule.best_cuts(gains, longest)
        )
        assert feasible_gains[selected_mask] == pytest.approx(
            max(feasible_gains.values())
        )


def test_curtailment_duration_is_limited_per_site(spark):
    limits = {"two": 2, "never": 0, "open": None}
    rows = [
        (site, MONDAY + hour * HOUR, 1.0, False, 1.0, gain)
        for site in [*limits, "unlisted"]
        for hour, gain in {-1: 5.0, 0: 1.0, 1: 7.0, 3: 2.0}.items()
    ]
    asset_rows = [
        {"asset_id": s, "asset_kind": "site", "max_cut_hours": n}
        for s, n in limits.items()
    ]
    curtailments_df = schedule.plan_curtailments(
        spark.createDataFrame(rows, SITE_HOURS_SCHEMA)
    )
    limited_df = schedule.limit_curtailment_duration(
        curtailments_df, table(spark, "flex_assets", asset_rows)
    )
    gains = dict(limited_df.groupBy("site_id").sum("gain_eur").collect())
    assert gains == {"two": 14, "open": 15, "unlisted": 15}


@pytest.mark.parametrize("tables", ["sample", "rough_sample"])
def test_no_registered_battery_exceeds_its_rated_power(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rated_power_sql = (
        "SELECT asset_id, rated_power_mw FROM flex_assets WHERE rated_power_mw < 1e6"
    )
    rated_power = dict(
        query_spec(data_dir, "hourly_prices", rated_power_sql).fetchall()
    )
    plan_rows = jobs.flexibility_schedule_within_limits(spark, data_dir).collect()
    battery_rows = [
        row
        for row in plan_rows
        if row.lever == "battery" and rated_power.get(row.asset_id, 0) > 0
    ]
    assert battery_rows and all(
        abs(row.energy_mwh) < rated_power[row.asset_id] + 1e-6 for row in battery_rows
    )
