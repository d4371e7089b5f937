"""Unbilled energy: energy delivered by substations but not recorded by their meters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, lit, max_by, when

from wattmill.functions.numeric import percent
from wattmill.operators.ordering import with_rank
from wattmill.plans.grid.fraud import EUR_PER_KWH
from wattmill.session import materialize, stage


def latest_daily_values(readings: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return the latest non-null value for each `key_col` and date as `kwh`."""
    return (
        readings.dropna(subset=value_col)
        .groupBy(key_col, "reading_date")
        .agg(max_by(value_col, "reading_id").alias("kwh"))
    )


def meter_balance(
    outflows: DataFrame, readings: DataFrame, meters: DataFrame
) -> DataFrame:
    """Reconcile each substation's delivered and metered energy over the days it reported.

    Missing days are imputed with the meter's mean so that data gaps are not mistaken for theft.
    They are counted per meter rather than expanded into rows, and large substations are aggregated in parts.
    """
    daily_outflows = stage(
        latest_daily_values(outflows, "substation_id", "delivered_kwh")
    )
    substation_totals = stage(
        daily_outflows.groupBy("substation_id").agg(
            count("*").alias("day_count"), F.sum("kwh").alias("delivered_kwh")
        )
    )
    meter_lookup = stage(
        meters.select("meter_id", "substation_id").join(
            substation_totals, "substation_id"
        )
    )
    reported_days = daily_outflows.select(
        "substation_id", "reading_date", lit(True).alias("reported")
    )
    meter_stats = (
        latest_daily_values(readings, "meter_id", "consumption_kwh")
        .join(meter_lookup, "meter_id")
        .join(reported_days, ["substation_id", "reading_date"], "left")
        .groupBy("meter_id")
        .agg(
            avg("kwh").alias("usual_kwh"),
            count("reported").alias("metered_days"),
            F.sum(when(col("reported"), col("kwh"))).alias("metered_kwh"),
        )
    )
    missing_days = col("day_count") - coalesce("metered_days", lit(0))
    aggregations = {
        "meter_count": count("*"),
        "missing_meter_days": F.sum(missing_days),
        "metered_kwh": F.sum("metered_kwh"),
        "estimated_kwh": F.sum(missing_days * col("usual_kwh")),
    }
    metered_totals = (
        meter_lookup.join(meter_stats, "meter_id", "left")
        .groupBy("substation_id")
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    unbilled_kwh = col("delivered_kwh") - col("metered_kwh") - col("estimated_kwh")
    unbilled_pct = when(
        col("delivered_kwh") > 0, percent(unbilled_kwh, "delivered_kwh")
    )
    balance = materialize(
        substation_totals.join(metered_totals, "substation_id", "left")
        .fillna(0, list(aggregations))
        .select(
            *("substation_id", "day_count", "meter_count", "missing_meter_days"),
            *("delivered_kwh", "metered_kwh", "estimated_kwh"),
            unbilled_kwh.alias("unbilled_kwh"),
            unbilled_pct.alias("unbilled_pct"),
            (EUR_PER_KWH * unbilled_kwh).alias("unbilled_eur"),
        )
    )
    return with_rank(balance, "loss_rank", F.round("unbilled_kwh", 4))
