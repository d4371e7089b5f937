"""Evaluation of fraud detection against field visit outcomes or ground-truth labels."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from wattmill.functions.numeric import percent
from wattmill.functions.rules import first_match
from wattmill.plans.grid import fraud
from wattmill.plans.grid.profiles import deviation_profiles, with_anomaly_score
from wattmill.session import materialize

CONFIRMING_OUTCOMES = ("anomaly_found", "meter_replaced")
# Fallback fraud type for labelled meters with too few readings to be classified.
UNJUDGED = "UNJUDGED"


def field_validation(profiles: DataFrame, interventions: DataFrame) -> DataFrame:
    """Count each rule's meters by latest visit outcome and compute the confirmation rate."""
    outcome = col("intervention_outcome")
    visit_status = first_match(
        (outcome.isin(*CONFIRMING_OUTCOMES), "confirmed"),
        (outcome == "ok", "cleared"),
        (col("already_investigated"), "unclear"),
        otherwise="unvisited",
    )
    counts = [
        count_if(visit_status == status).alias(f"{status}_count")
        for status in ("confirmed", "cleared", "unclear", "unvisited")
    ]
    conclusive_count = col("confirmed_count") + col("cleared_count")
    return (
        fraud.with_last_intervention(fraud.with_rule_type(profiles), interventions)
        .groupBy("rule_type")
        .agg(count("*").alias("meter_count"), *counts)
        .withColumn("confirmed_pct", percent("confirmed_count", conclusive_count))
    )


def confusion_matrix(predictions: DataFrame, labels: DataFrame) -> DataFrame:
    """Count meters by true `label` and predicted `fraud_type`.

    Where the two match, `pct_of_label` is the recall. `labels` must have one row per `meter_id`.
    """
    label_total = F.sum("meter_count").over(Window.partitionBy("label"))
    return (
        labels.join(predictions, "meter_id", "left")
        .fillna(UNJUDGED, "fraud_type")
        .groupBy("label", "fraud_type")
        .agg(
            count("*").alias("meter_count"),
            count_if("is_anomaly").alias("flagged_by_model"),
        )
        .withColumn("pct_of_label", percent("meter_count", label_total))
    )


def validate_on_labels(
    curves: DataFrame, meters: DataFrame, labels: DataFrame
) -> DataFrame:
    """Run end-to-end detection on load curves and return the confusion matrix against `labels`."""
    scored = with_anomaly_score(materialize(deviation_profiles(curves, meters)))
    return confusion_matrix(fraud.with_fraud_type(scored), labels)
