"""The grid loss study pipeline, whose stages exchange data through persisted tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from wattmill.functions.numeric import null_to_zero
from wattmill.operators.projection import union_by_name
from wattmill.plans.grid import diagnostics, drift, fraud, network, profiles, validation
from wattmill.plans.stages import StagedPipeline
from wattmill.sources.csv_tables import load_bronze
from wattmill.sources.lakehouse import Lakehouse

SOURCES = (
    "load_curves",
    "meters",
    "interventions",
    "substation_measures",
    "substations",
)

PROFILES = "silver.meter_profiles"
SCORES = "silver.meter_anomaly_scores"
SUSPECTS = "silver.fraud_suspects"
LOSSES = "silver.substation_losses"
FRAUD_PLAN = "gold.fraud_action_plan"
NETWORK_PLAN = "gold.network_action_plan"
SUMMARY = "gold.grid_loss_summary"


def store_scores(lakehouse: Lakehouse, scored_profiles: DataFrame) -> DataFrame:
    """Overwrite the anomaly score table and report how many meters were flagged."""
    scores = lakehouse.replace(SCORES, profiles.anomaly_scores(scored_profiles))
    lakehouse.report("meter_detection_rate", profiles.detection_rate(scores))
    return scores


def executive_summary(fraud_plan: DataFrame, network_plan: DataFrame) -> DataFrame:
    """Aggregate open actions and potential recovery (EUR) for each of the three field teams.

    The `rule_` columns exclude model-only detections, for readers who do not want estimates.
    """
    loss = col("annual_loss_eur")

    def summarize_plan(
        category: str,
        team: str,
        plan: DataFrame,
        action_count: Column,
        is_rule_based: Column,
    ) -> DataFrame:
        return plan.select(
            lit(category).alias("category"),
            lit(team).alias("team"),
            null_to_zero(F.sum(action_count)).alias("action_count"),
            null_to_zero(F.sum(loss)).alias("recovery_eur"),
            null_to_zero(F.sum(when(is_rule_based, action_count))).alias(
                "rule_action_count"
            ),
            null_to_zero(F.sum(when(is_rule_based, loss))).alias("rule_recovery_eur"),
        )

    fraud_type = col("fraud_type")
    always_true = lit(True)
    return union_by_name(
        [
            summarize_plan(
                "Fraudes et sous-comptage",
                "Equipes anti-fraude",
                fraud_plan,
                col("to_investigate"),
                fraud_type != fraud.MODEL_ONLY,
            ),
            summarize_plan(
                "Pertes techniques reseau",
                "Equipes maintenance reseau",
                network_plan,
                lit(1),
                always_true,
            ),
            summarize_plan(
                "Compteurs defaillants",
                "Techniciens metrologie",
                fraud_plan.filter(fraud_type == fraud.FAULTY),
                col("meter_count"),
                always_true,
            ),
        ]
    )


class GridLossPipeline(StagedPipeline):
    """Pipeline that builds the bronze, silver and gold tables for grid loss analysis."""

    name = "grid_loss"
    stages = ("bronze", "silver", "gold", "reports")
    tables = (
        *[f"bronze.{source}" for source in SOURCES],
        *(PROFILES, SCORES, SUSPECTS, LOSSES),
        *(FRAUD_PLAN, NETWORK_PLAN, SUMMARY),
    )

    def bronze(self) -> None:
        """Load the five sources into bronze tables using their declared schemas."""
        load_bronze(self.lakehouse, self.data_dir, SOURCES)

    def silver(self) -> None:
        """Profile, score and classify the meters, and compute substation losses."""
        lakehouse = self.lakehouse
        curves, meters, interventions, measurements, substations = self.read_bronze(
            *SOURCES
        )
        meter_profiles, _ = lakehouse.replace_all(
            {
                PROFILES: profiles.deviation_profiles(curves, meters),
                LOSSES: network.substation_losses(measurements, substations),
            }
        )
        scored = profiles.with_anomaly_score(meter_profiles)
        store_scores(lakehouse, scored)
        lakehouse.replace(
            SUSPECTS, fraud.filter_suspects(fraud.classify(scored, interventions))
        )

    def gold(self) -> None:
        """Build both action plans and their summary, and report the number of findings."""
        lakehouse = self.lakehouse
        suspects = lakehouse.read(SUSPECTS)
        losses = lakehouse.read(LOSSES)
        plans = lakehouse.replace_all(
            {
                FRAUD_PLAN: fraud.action_plan(suspects),
                NETWORK_PLAN: network.action_plan(
                    losses, lakehouse.read("bronze.substations")
                ),
            }
        )
        lakehouse.replace(SUMMARY, executive_summary(*plans))
        critical_count = losses.select(count_if(col("risk_level") == network.CRITICAL))
        findings = suspects.agg(count("*").alias("suspect_meters"))
        lakehouse.report(
            "grid_loss_findings",
            findings.withColumn("critical_substations", critical_count.scalar()),
        )

    def reports(self) -> None:
        """Build all analyst reports from the stored tables, without recomputing scores."""
        curves, meters, interventions, _, substations = self.read_bronze(*SOURCES)
        meter_profiles = self.lakehouse.read(PROFILES)
        suspects = self.lakehouse.read(SUSPECTS)
        self.store_reports(
            zero_consumption_by_type=diagnostics.zero_consumption_by_type(
                curves, meters
            ),
            client_month_profile=diagnostics.client_month_profile(curves, meters),
            low_consumption_flags=diagnostics.low_consumption_flags(curves, meters),
            meter_consumption_falls=drift.detect_consumption_drops(curves, meters),
            meter_usage_clusters=profiles.usage_clusters(meter_profiles, curves),
            fraud_suspect_summary=fraud.suspect_summary(suspects),
            fraud_work_orders=fraud.work_orders(suspects, substations),
            fraud_field_validation=validation.field_validation(
                meter_profiles, interventions
            ),
        )

    def result(self) -> DataFrame:
        """Read the stored executive summary."""
        return self.lakehouse.read(SUMMARY)
