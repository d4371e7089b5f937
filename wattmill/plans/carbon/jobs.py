"""Carbon accounting entry points. All jobs read their feeds from `landing_lines` in `data_dir`."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from wattmill.plans.carbon import emissions, supply
from wattmill.sources.feeds import read_feed, read_registry, materialize_registries
from wattmill.sources.lakehouse import Lakehouse

EMISSIONS_DETAIL = "gold.emissions_detail"
DAILY_EMISSIONS = "gold.daily_emissions"
DAILY_CONSUMPTION = "gold.daily_consumption"
RENEWABLES = "silver.renewable_production"
_LOOKUP_FEEDS = ("emission_factors", "carbon_prices", "daily_weather")


def _build_emissions_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    lookups = materialize_registries(spark, data_dir, *_LOOKUP_FEEDS)
    return emissions.emissions_detail(
        read_feed(spark, data_dir, "source_production"), *lookups
    )


def carbon_reporting_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the emissions detail table, refresh both daily tables and return yearly compliance."""
    lakehouse = Lakehouse(spark, output_dir)
    detail = carbon_emissions_detail(spark, data_dir, lakehouse.root.location)
    demand = read_feed(spark, data_dir, "sector_consumption")
    lakehouse.replace_days(
        DAILY_CONSUMPTION, supply.demand_coverage(demand, detail), "report_date"
    )
    daily = emissions.daily_compliance(
        detail, read_registry(spark, data_dir, "esg_targets")
    )
    return emissions.yearly_compliance(lakehouse.replace(DAILY_EMISSIONS, daily))


def carbon_emissions_detail(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append new production reports, with their emissions and cost, to the emissions detail table.

    Raises `ValueError` if post-write validation finds duplicate reports or mismatched totals.
    """
    lakehouse = Lakehouse(spark, output_dir)
    stored = lakehouse.append_new(
        EMISSIONS_DETAIL,
        _build_emissions_detail(spark, data_dir),
        ["line_id"],
        "report_date",
    )
    metrics = lakehouse.report(
        "emissions_validation", emissions.validation_metrics(stored)
    )
    totals = (metrics.stored_tonnes or 0.0, metrics.expected_tonnes or 0.0)
    if metrics.doubled_reports or not math.isclose(*totals, rel_tol=1e-6, abs_tol=1e-6):
        raise ValueError(f"The stored emissions do not add up: {metrics.asDict()}")
    return stored


def carbon_daily_compliance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily emissions by category, with year-to-date compliance against the annual cap."""
    targets = read_registry(spark, data_dir, "esg_targets")
    daily = emissions.daily_compliance(
        _build_emissions_detail(spark, data_dir), targets
    )
    return Lakehouse(spark, output_dir).replace(DAILY_EMISSIONS, daily)


def carbon_cap_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project annual emissions as of each day and estimate the certificate cost of any excess."""
    factors, prices, weather, targets = materialize_registries(
        spark, data_dir, *_LOOKUP_FEEDS, "esg_targets"
    )
    reports = read_feed(spark, data_dir, "source_production")
    detail = emissions.emissions_detail(reports, factors, prices, weather)
    return emissions.project_annual_emissions(detail, prices, targets)


def energy_mix_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return production, emissions and carbon cost by category (renewable or fossil)."""
    return emissions.energy_mix(_build_emissions_detail(spark, data_dir))


def sector_demand_coverage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the daily ratio of company production to demand into the daily consumption table.

    Existing dates are overwritten because late-arriving files change their totals.
    """
    production = emissions.clean_production(
        read_feed(spark, data_dir, "source_production")
    )
    coverage = supply.demand_coverage(
        read_feed(spark, data_dir, "sector_consumption"), production
    )
    return Lakehouse(spark, output_dir).replace_days(
        DAILY_CONSUMPTION, coverage, "report_date"
    )


def renewable_sources_unified(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily solar, wind and hydro reports to one table with a common schema."""
    feeds = [
        read_feed(spark, data_dir, f)
        for f in ("solar_parks", "wind_parks", "hydro_plants")
    ]
    return Lakehouse(spark, output_dir).replace(
        RENEWABLES, supply.unify_renewables(*feeds)
    )
