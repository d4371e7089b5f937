"""Emissions per production report, and aggregates compared with the company's targets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    last,
    lit,
    make_date,
    try_divide,
    when,
    year,
)

from wattmill.functions.numeric import percent
from wattmill.operators.projection import union_by_name
from wattmill.session import materialize
from wattmill.sources.feeds import field_names

# Sentinel production value that a plant reports when its meter has failed.
PRODUCTION_ERROR_CODE = -999
RENEWABLE = "Renouvelable"
TOTAL_COLUMNS = ("production_kwh", "emissions_tonnes", "carbon_cost_eur")


def _total_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in TOTAL_COLUMNS]


def clean_production(reports: DataFrame) -> DataFrame:
    """Drop null and error-code production values and deduplicate, keeping the lowest `line_id`."""
    return (
        reports.filter(col("production_kwh") != PRODUCTION_ERROR_CODE)
        .groupBy(*field_names("source_production"))
        .agg(F.min("line_id").alias("line_id"))
    )


def emissions_detail(
    reports: DataFrame, factors: DataFrame, prices: DataFrame, weather: DataFrame
) -> DataFrame:
    """Compute each production report's emissions and their cost at that day's carbon price.

    The three lookup tables must have one row per join key. Unmatched reports are kept with nulls
    so that gaps in the reference data remain visible.
    """
    emissions_kg = col("production_kwh") * col("kg_co2_per_kwh")
    emissions_tonnes = emissions_kg / 1000
    return (
        clean_production(reports)
        .join(factors, "energy_source", "left")
        .join(prices, "report_date", "left")
        .join(weather, "report_date", "left")
        .select(
            "line_id",
            "report_date",
            "plant_id",
            "energy_source",
            "production_kwh",
            "category",
            "kg_co2_per_kwh",
            "eur_per_tonne",
            "temperature_c",
            "sun_hours",
            "wind_speed_ms",
            emissions_kg.alias("emissions_kg"),
            emissions_tonnes.alias("emissions_tonnes"),
            (emissions_tonnes * col("eur_per_tonne")).alias("carbon_cost_eur"),
        )
    )


def validation_metrics(detail: DataFrame) -> DataFrame:
    """Return stored and recomputed emission totals, plus duplicate and missing-factor counts."""
    return detail.agg(
        count("*").alias("reports"),
        (count("*") - count_distinct("line_id")).alias("doubled_reports"),
        count_if(col("kg_co2_per_kwh").isNull()).alias("reports_without_factor"),
        F.sum("emissions_tonnes").alias("stored_tonnes"),
        (F.sum(col("production_kwh") * col("kg_co2_per_kwh")) / 1000).alias(
            "expected_tonnes"
        ),
    )


def daily_compliance(detail: DataFrame, targets: DataFrame) -> DataFrame:
    """Aggregate by day and category, and check emissions against the annual cap.

    A single day rarely exceeds an annual cap, so year-to-date emissions are also checked.
    """
    by_category = materialize(
        detail.filter(col("report_date").isNotNull())
        .groupBy("report_date", "category")
        .agg(*_total_aggregates())
    )
    ytd_window = Window.partitionBy("target_year").orderBy("report_date")
    daily_totals = (
        by_category.groupBy("report_date", year("report_date").alias("target_year"))
        .agg(
            F.sum("production_kwh").alias("day_kwh"),
            F.sum("emissions_tonnes").alias("tonnes"),
        )
        .withColumn("ytd_tonnes", F.sum("tonnes").over(ytd_window))
        .join(targets, "target_year", "left")
    )
    renewable_share = when(
        col("category") == RENEWABLE, percent("production_kwh", "day_kwh")
    )
    gap_pct = 100 * (try_divide("emissions_tonnes", "max_tonnes") - 1)
    return by_category.join(daily_totals, "report_date").select(
        "report_date",
        "category",
        *TOTAL_COLUMNS,
        renewable_share.otherwise(0.0).alias("renewable_share_pct"),
        "renewable_target_pct",
        "max_tonnes",
        gap_pct.alias("gap_pct"),
        (gap_pct <= 0).alias("compliant"),
        "ytd_tonnes",
        (col("ytd_tonnes") <= col("max_tonnes")).alias("ytd_compliant"),
    )


def project_annual_emissions(
    detail: DataFrame, prices: DataFrame, targets: DataFrame
) -> DataFrame:
    """Extrapolate mean emissions per reporting day to year end and compare with the annual cap.

    Projections are point-in-time: each uses only data up to its date, with carbon prices
    forward-filled. The windows run over one row per calendar day.
    """
    day = col("report_date")
    emissions = detail.select(day, "emissions_tonnes")
    quotes = prices.select(day, "eur_per_tonne")
    ytd_window = Window.partitionBy("target_year").orderBy(day)
    days_left = datediff(make_date("target_year", lit(12), lit(31)), day)
    projected = col("ytd_tonnes") + avg("tonnes").over(ytd_window) * days_left
    overrun = col("projected_tonnes") - col("max_tonnes")
    excess = when(overrun < 0, 0.0).otherwise(overrun)
    return (
        union_by_name([emissions, quotes])
        .filter(day.isNotNull())
        .groupBy(day, year(day).alias("target_year"))
        .agg(
            F.sum("emissions_tonnes").alias("tonnes"),
            F.max("eur_per_tonne").alias("quote"),
        )
        .withColumn(
            "eur_per_tonne", last("quote", ignorenulls=True).over(Window.orderBy(day))
        )
        .dropna(subset="tonnes")
        .withColumn("ytd_tonnes", F.sum("tonnes").over(ytd_window))
        .withColumn("projected_tonnes", projected)
        .join(targets, "target_year", "left")
        .select(
            day,
            "ytd_tonnes",
            "projected_tonnes",
            "max_tonnes",
            excess.alias("excess_tonnes"),
            (F.round(excess, 6) > 0).alias("overrun_expected"),
            "eur_per_tonne",
            (excess * col("eur_per_tonne")).alias("certificate_cost_eur"),
        )
    )


def yearly_compliance(daily: DataFrame) -> DataFrame:
    """Return annual totals and targets, with the first date on which the cap was exceeded."""
    renewable_kwh = when(col("category") == RENEWABLE, col("production_kwh")).otherwise(
        0
    )
    return daily.groupBy(year("report_date").alias("report_year")).agg(
        *_total_aggregates(),
        percent(F.sum(renewable_kwh), F.sum("production_kwh")).alias(
            "renewable_share_pct"
        ),
        F.max("renewable_target_pct").alias("renewable_target_pct"),
        F.max("max_tonnes").alias("max_tonnes"),
        F.min(when(~col("ytd_compliant"), col("report_date"))).alias("cap_exceeded_on"),
    )


def energy_mix(detail: DataFrame) -> DataFrame:
    """Compute each category's totals and share of production over the whole period."""
    by_category = materialize(
        detail.groupBy("category").agg(
            count("*").alias("record_count"), *_total_aggregates()
        )
    )
    total_kwh = by_category.select(F.sum("production_kwh")).scalar()
    return by_category.withColumn(
        "production_share_pct", percent("production_kwh", total_kwh)
    )
