"""Job entry points for demand response, reading source tables from `data_dir`.

`rules` holds the thresholds; `market.load_rules` reads them from a file.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattmill.operators.projection import union_by_name
from wattmill.plans.consumption import cleaning, gold, hourly
from wattmill.plans.flexibility import response, schedule
from wattmill.plans.flexibility.refresh import (
    BatteryDispatchRefresh,
    DemandResponseRefresh,
)
from wattmill.plans.flexibility.scenarios import compare_scenarios
from wattmill.plans.market import MarketRules, load_scenarios
from wattmill.session import materialize, stage
from wattmill.sources.feeds import read_feed, valid_records
from wattmill.sources.lakehouse import Lakehouse
from wattmill.sources.tables import read_table, read_tables
from wattmill.streaming.intake import consume_table, process_new_files, unchanged

SITE_RECOMMENDATIONS = "gold.demand_response_hourly"
BATTERY_RECOMMENDATIONS = "gold.battery_dispatch_hourly"


def _read_site_context(spark: SparkSession, data_dir: str) -> response.SiteContext:
    table_names = ("market_prices", "maintenance_events", "weather_hours", "sites")
    return response.SiteContext(*read_tables(spark, data_dir, *table_names))


def _build_trusted_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    trusted_readings = response.filter_trusted_readings(
        read_table(spark, data_dir, "site_readings")
    )
    return hourly.aggregate_site_hours(cleaning.clean_readings(trusted_readings))


def _with_market_context(
    spark: SparkSession, data_dir: str, hours: DataFrame
) -> DataFrame:
    """Enrich site hours with the maintenance flag, site attributes and spot prices."""
    maintenance, sites, quotes = read_tables(
        spark, data_dir, "maintenance_events", "sites", "market_prices"
    )
    enriched_hours = hourly.with_sites(
        hourly.with_maintenance(hours, maintenance), sites
    )
    return hourly.with_prices(enriched_hours, quotes)


def market_price_signals(
    spark: SparkSession, data_dir: str, rules: MarketRules = MarketRules()
) -> DataFrame:
    """Report price spikes hidden by hourly means and the load that could be curtailed."""
    hours = _with_market_context(spark, data_dir, _build_trusted_hours(spark, data_dir))
    return response.market_signals(
        read_table(spark, data_dir, "market_prices"), hours, rules
    )


def demand_response_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: MarketRules = MarketRules(),
) -> DataFrame:
    """Append curtailment recommendations for new site hours; existing rows are not updated."""
    recommendations = response.recommend_site_actions(
        _build_trusted_hours(spark, data_dir),
        _read_site_context(spark, data_dir),
        rules,
    )
    lakehouse = Lakehouse(spark, output_dir)
    return lakehouse.append_and_compare(
        SITE_RECOMMENDATIONS, recommendations, hourly.SITE_HOUR_KEY, "hour_start"
    )


def demand_response_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    rules: MarketRules = MarketRules(),
) -> DataFrame:
    """Update recommendations and alerts for each batch of readings, and return the alerts.

    If `every` is set, for example to `15 minutes`, the job processes new readings until stopped.
    """
    load_context = partial(_read_site_context, spark, data_dir)
    job = DemandResponseRefresh(Lakehouse(spark, output_dir), load_context, rules)
    return consume_table(job, data_dir, "site_readings", every)


def battery_dispatch_hourly(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    rules: MarketRules = MarketRules(),
) -> DataFrame:
    """Append charge and discharge recommendations for new battery hours."""
    raw, quotes = read_tables(spark, data_dir, "site_readings", "market_prices")
    # Only the site-hour keys are needed, so deduplication can be skipped.
    site_hours = hourly.aggregate_site_hours(
        cleaning.filter_valid_readings(response.filter_trusted_readings(raw))
    )
    battery_readings = read_feed(spark, data_dir, "battery_readings")
    recommendations = response.recommend_battery_actions(
        battery_readings, hourly.with_prices(site_hours, quotes), rules
    )
    lakehouse = Lakehouse(spark, output_dir)
    return lakehouse.append_and_compare(
        BATTERY_RECOMMENDATIONS,
        recommendations,
        response.BATTERY_HOUR_KEY,
        "hour_start",
    )


def battery_dispatch_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    rules: MarketRules = MarketRules(),
) -> DataFrame:
    """Incrementally update all recommendations and alerts; return the battery recommendations."""
    load_context = partial(_read_site_context, spark, data_dir)
    job = BatteryDispatchRefresh(Lakehouse(spark, output_dir), load_context, rules)
    parse_battery_records = partial(valid_records, feed="battery_readings")
    process_new_files(
        job,
        data_dir,
        {"site_readings": unchanged, "landing_lines": parse_battery_records},
        every,
    )
    return job.result()


def battery_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate isolated missing battery charge and power values from adjacent readings."""
    return response.interpolate_battery_gaps(
        read_feed(spark, data_dir, "battery_readings")
    )


def flexibility_gain_summary(
    spark: SparkSession, data_dir: str, rules: MarketRules = MarketRules()
) -> DataFrame:
    """Summarise the potential gain from curtailment and battery dispatch recommendations."""
    hours = materialize(
        _with_market_context(spark, data_dir, _build_trusted_hours(spark, data_dir))
    )
    battery_readings = read_feed(spark, data_dir, "battery_readings")
    battery_recommendations = response.recommend_battery_actions(
        battery_readings, hours, rules
    )
    return response.gain_summary(
        response.with_recommendation(hours, rules), battery_recommendations
    )


def demand_response_scenarios(
    spark: SparkSession,
    data_dir: str,
    scenarios: Mapping[str, MarketRules] | None = None,
) -> DataFrame:
    """Compare recommendations and their gains across threshold scenarios.

    `scenarios` defaults to those defined in `plans/scenarios.json`.
    """
    hours = stage(
        _with_market_context(spark, data_dir, _build_trusted_hours(spark, data_dir))
    )
    battery_hours = response.priced_battery_hours(
        read_feed(spark, data_dir, "battery_readings"), hours
    )
    return compare_scenarios(
        hours, battery_hours, load_scenarios() if scenarios is None else scenarios
    )


def flexibility_schedule_optimisation(
    spark: SparkSession,
    data_dir: str,
    max_cut_hours_per_day: int | None = None,
    rules: MarketRules = MarketRules(),
) -> DataFrame:
    """Schedule curtailments and battery cycles to maximise total gain over the whole period.

    Returns one row per scheduled curtailment and per available battery hour. `energy_mwh` is the
    reduction in grid demand, negative while charging; `soc_pct` is the end-of-hour state of charge.
    Sites curtail in every profitable hour unless `max_cut_hours_per_day` is set.
    """
    return _build_schedule(spark, data_dir, rules, None, max_cut_hours_per_day)


def flexibility_schedule_within_limits(
    spark: SparkSession, data_dir: str, rules: MarketRules = MarketRules()
) -> DataFrame:
    """Maximise gain subject to the battery size and curtailment duration limits of each asset."""
    return _build_schedule(
        spark, data_dir, rules, read_table(spark, data_dir, "flex_assets"), None
    )


def _build_schedule(
    spark: SparkSession,
    data_dir: str,
    rules: MarketRules,
    assets: DataFrame | None,
    max_cut_hours_per_day: int | None,
) -> DataFrame:
    site_hours = _with_market_context(
        spark, data_dir, _build_trusted_hours(spark, data_dir)
    )
    battery_hours = stage(
        response.aggregate_battery_hours(read_feed(spark, data_dir, "battery_readings"))
    )
    # A site can have many batteries, so compute the market context once per site and hour.
    join_keys = list(hourly.SITE_HOUR_KEY)
    market_context = _with_market_context(
        spark, data_dir, battery_hours.select(join_keys).distinct()
    )
    model = schedule.BatteryModel(
        min_soc_pct=rules.min_soc_pct, max_soc_pct=rules.max_soc_pct
    )
    battery_schedule = schedule.plan_batteries(
        battery_hours.join(market_context, join_keys), model, assets
    )
    curtailments = schedule.plan_curtailments(
        gold.curtailable_hours(site_hours, rules), max_cut_hours_per_day
    )
    return union_by_name(
        [
            battery_schedule,
            (
                curtailments
                if assets is None
                else schedule.limit_curtailment_duration(curtailments, assets)
            ),
        ]
    )
