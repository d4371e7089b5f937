"""Substation technical losses and repair planning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, struct

from wattmill.functions.numeric import settled
from wattmill.functions.rules import first_match
from wattmill.operators.ordering import with_rank
from wattmill.plans.grid.fraud import EUR_PER_KWH
from wattmill.session import materialize

CRITICAL, NORMAL = "CRITIQUE", "NORMAL"
# The measurements are assumed to cover one quarter.
QUARTERS_PER_YEAR = 4


def _has_high_losses() -> Column:
    return settled("avg_loss_pct") > 15


def _is_overloaded() -> Column:
    return settled("avg_load_pct") > 90


def substation_losses(measurements: DataFrame, substations: DataFrame) -> DataFrame:
    """Compute losses, load, annual loss cost and risk level for each registered substation."""
    metrics = {
        "reading_count": count("*"),
        "avg_loss_pct": avg("loss_pct"),
        "max_loss_pct": F.max("loss_pct"),
        "avg_load_pct": avg("max_load_pct"),
        "peak_load_pct": F.max("max_load_pct"),
        "avg_voltage_deviation_pct": avg("voltage_deviation_pct"),
        "avg_injected_kwh": avg("energy_injected_kwh"),
        "total_loss_kwh": F.sum("loss_kwh"),
        "annual_loss_eur": F.sum("loss_kwh") * QUARTERS_PER_YEAR * EUR_PER_KWH,
    }
    risk_level = first_match(
        (_has_high_losses(), CRITICAL),
        (settled("avg_loss_pct") > 10, "ELEVE"),
        (_is_overloaded(), "SURCHARGE"),
        otherwise=NORMAL,
    )
    return (
        measurements.groupBy("substation_id")
        .agg(*[metric.alias(name) for name, metric in metrics.items()])
        .join(substations, "substation_id")
        .select(
            "substation_id",
            "region_name",
            "capacity_kva",
            *metrics,
            risk_level.alias("risk_level"),
        )
    )


def action_plan(losses: DataFrame, substations: DataFrame) -> DataFrame:
    """Assign a repair and its cost (EUR) to each at-risk substation, ranked by annual loss cost."""
    capacity = col("capacity_kva").cast("bigint")

    def build_repair(action: str, cost: Column) -> Column:
        return struct(lit(action).alias("action"), cost.cast("bigint").alias("cost"))

    repair = first_match(
        (
            _has_high_losses(),
            build_repair("Refection cable + inspection transformateur", 50 * capacity),
        ),
        (
            _is_overloaded(),
            build_repair("Renforcement ou repartition charge", 30 * capacity),
        ),
        otherwise=build_repair("Inspection standard", lit(5000)),
    )
    plan = (
        losses.filter(col("risk_level") != NORMAL)
        .join(substations.select("substation_id", "city"), "substation_id", "left")
        .select(
            "substation_id",
            "region_name",
            "city",
            "risk_level",
            "avg_loss_pct",
            "annual_loss_eur",
            repair["action"].alias("repair_action"),
            repair["cost"].alias("fix_cost_eur"),
        )
    )
    return with_rank(materialize(plan), "loss_rank", settled("annual_loss_eur", 4))
