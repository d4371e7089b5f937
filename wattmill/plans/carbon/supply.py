"""Demand coverage, and schema normalisation for the renewable production feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, try_divide

from wattmill.functions.times import parse_day
from wattmill.operators.projection import union_by_name

KWH_PER_MWH = 1000


def demand_coverage(demand: DataFrame, production: DataFrame) -> DataFrame:
    """Compute the daily ratio of cleaned `production` to consumption across all sectors.

    Both sides are aggregated by day before the join to avoid fan-out.
    """
    daily_production = production.groupBy("report_date").agg(
        F.sum("production_kwh").alias("production_kwh")
    )
    return (
        demand.groupBy(parse_day("date_text").alias("report_date"))
        .agg(
            F.sum("consumption_kwh").alias("consumption_kwh"),
            F.sum("site_count").alias("site_count"),
        )
        .filter(col("report_date").isNotNull())
        .join(daily_production, "report_date", "left")
        .withColumn("coverage_ratio", try_divide("production_kwh", "consumption_kwh"))
    )


def unify_renewables(solar: DataFrame, wind: DataFrame, hydro: DataFrame) -> DataFrame:
    """Normalise the three feeds' column names, units and dates, then union and deduplicate."""
    normalised = {
        "solar": solar.withColumnsRenamed(
            {"park_id": "plant_id", "park_state": "plant_state"}
        ),
        "wind": wind.withColumnsRenamed(
            {"park_code": "plant_id", "run_state": "plant_state"}
        ).withColumn("production_kwh", KWH_PER_MWH * col("production_mwh")),
        "hydro": hydro.withColumnRenamed("alert_code", "plant_state").withColumn(
            "report_date", parse_day("date_text")
        ),
    }
    common_cols = ["plant_id", "report_date", "production_kwh", "plant_state"]
    reports = [
        df.select(lit(source_kind).alias("source_kind"), *common_cols)
        for source_kind, df in normalised.items()
    ]
    return union_by_name(reports).dropna(subset=["plant_id", "report_date"]).distinct()
