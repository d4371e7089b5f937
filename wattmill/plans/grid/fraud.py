"""Classify suspect meters from their profiles and plan field inspections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, lit, struct, when

from wattmill.functions.numeric import settled
from wattmill.functions.rules import first_match, map_values
from wattmill.operators.ordering import greatest_first, with_running_totals
from wattmill.plans.grid.diagnostics import UNSTABLE_VOLTAGE_THRESHOLD
from wattmill.plans.grid.profiles import filter_by_min_readings

# Cost of one lost kWh.
EUR_PER_KWH = 0.15
NORMAL = "NORMAL"
MODEL_ONLY = "ML_ANOMALY"
FAULTY = "METER_FAULTY"
# Maps each fraud type to its (priority, field action).
ACTIONS_BY_FRAUD_TYPE = {
    "FRAUD_ACTIVE": (1, "Agent anti-fraude + equipement verification"),
    "ZERO_CONSUMPTION": (2, "Agent anti-fraude + verification terrain"),
    "FRAUD_SUSPECTED": (3, "Agent anti-fraude standard"),
    FAULTY: (4, "Technicien + compteur remplacement"),
    "METER_ERRATIC": (5, "Technicien diagnostic"),
    MODEL_ONLY: (5, "Investigation approfondie"),
}
CLASSIFICATION_COLUMNS = (
    "meter_id",
    "rule_type",
    "fraud_type",
    "last_intervention",
    "intervention_outcome",
    "already_investigated",
)


def with_rule_type(profiles: DataFrame) -> DataFrame:
    """Keep meters with enough readings and add their rule-based classification.

    Low consumption with stable voltage suggests tampering; unstable voltage suggests a fault.
    """
    deviation_pct = col("avg_deviation_pct")
    voltage_stddev = col("stddev_voltage")
    is_voltage_stable = voltage_stddev < 3
    rule_type = first_match(
        (col("zero_days") > 60, "ZERO_CONSUMPTION"),
        ((deviation_pct < -60) & is_voltage_stable, "FRAUD_ACTIVE"),
        ((deviation_pct < -40) & is_voltage_stable, "FRAUD_SUSPECTED"),
        (voltage_stddev > UNSTABLE_VOLTAGE_THRESHOLD, FAULTY),
        (col("stddev_consumption") > 0.8 * col("avg_consumption_kwh"), "METER_ERRATIC"),
        otherwise=NORMAL,
    )
    return filter_by_min_readings(profiles).withColumn("rule_type", rule_type)


def with_last_intervention(meters: DataFrame, interventions: DataFrame) -> DataFrame:
    """Join each meter's latest dated intervention, breaking ties by the greatest `outcome`."""
    latest = F.max(struct("intervention_date", "outcome"))
    latest_interventions = (
        interventions.filter(col("intervention_date").isNotNull())
        .groupBy("meter_id")
        .agg(
            latest["intervention_date"].alias("last_intervention"),
            latest["outcome"].alias("intervention_outcome"),
        )
    )
    return meters.join(latest_interventions, "meter_id", "left").withColumn(
        "already_investigated", col("last_intervention").isNotNull()
    )


def with_fraud_type(scored_profiles: DataFrame) -> DataFrame:
    """Add each meter's fraud type from the rules, falling back to the anomaly model."""
    is_model_only = (col("rule_type") == NORMAL) & col("is_anomaly")
    fraud_type = when(is_model_only, MODEL_ONLY).otherwise(col("rule_type"))
    return with_rule_type(scored_profiles).withColumn("fraud_type", fraud_type)


def classify(scored_profiles: DataFrame, interventions: DataFrame) -> DataFrame:
    """Add each meter's fraud type and latest intervention."""
    return with_last_intervention(with_fraud_type(scored_profiles), interventions)


def filter_suspects(classified_meters: DataFrame) -> DataFrame:
    """Keep the meters flagged by a rule or by the anomaly model."""
    return classified_meters.filter(col("fraud_type") != NORMAL)


def suspect_summary(suspect_meters: DataFrame) -> DataFrame:
    """Summarise suspect meters by fraud type, including how often the model agrees with the rule."""
    return suspect_meters.groupBy("fraud_type").agg(
        count("*").alias("meter_count"),
        count_if("already_investigated").alias("investigated"),
        count_if("is_anomaly").alias("flagged_by_model"),
        avg("avg_deviation_pct").alias("avg_deviation_pct"),
        avg("anomaly_score").alias("avg_anomaly_score"),
    )


def action_plan(suspect_meters: DataFrame) -> DataFrame:
    """Return the case counts, estimated revenue loss, priority and action for each fraud type."""
    missing_kwh_per_day = F.sum(_missing_kwh_per_day())
    priorities = {
        fraud_type: priority
        for fraud_type, (priority, _) in ACTIONS_BY_FRAUD_TYPE.items()
    }
    return (
        suspect_meters.groupBy("fraud_type")
        .agg(
            count("*").alias("meter_count"),
            count_if("already_investigated").alias("investigated"),
            count_if(~col("already_investigated")).alias("to_investigate"),
            avg("avg_deviation_pct").alias("avg_deviation_pct"),
            (missing_kwh_per_day * 90 * EUR_PER_KWH).alias("quarter_loss_eur"),
            (missing_kwh_per_day * 365 * EUR_PER_KWH).alias("annual_loss_eur"),
        )
        .withColumn("priority", map_values("fraud_type", priorities))
        .withColumn("team_action", _team_action())
    )


def work_orders(suspect_meters: DataFrame, substations: DataFrame) -> DataFrame:
    """Rank each region's uninvestigated suspects by descending annual gain, with a running total.

    Meters that record more than expected have zero gain and rank last.
    """
    regions = substations.select("substation_id", "region_name", "city")
    annual_gain = greatest(_missing_kwh_per_day() * 365 * EUR_PER_KWH, lit(0.0))
    open_cases = (
        suspect_meters.filter(~col("already_investigated"))
        .join(regions, "substation_id", "left")
        .select(
            "meter_id",
            *regions.columns,
            "fraud_type",
            _team_action(),
            annual_gain.alias("annual_gain_eur"),
        )
    )
    return with_running_totals(
        open_cases,
        [greatest_first(settled("annual_gain_eur", 6)), "meter_id"],
        so_far={"visit_order": lit(1), "cumulative_gain_eur": col("annual_gain_eur")},
        keys=["region_name"],
    )


def _missing_kwh_per_day() -> Column:
    return col("avg_expected_kwh") - col("avg_consumption_kwh")


def _team_action() -> Column:
    actions = {
        fraud_type: action for fraud_type, (_, action) in ACTIONS_BY_FRAUD_TYPE.items()
    }
    return map_values("fraud_type", actions).alias("team_action")
