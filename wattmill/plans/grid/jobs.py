"""Job entry points for the grid loss study.

Each job reads the source tables in `data_dir`; jobs that write tables put them under
`output_dir`. `grid_loss_study_run` builds all tables in one run and reuses intermediate results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from wattmill.operators.projection import union_by_name
from wattmill.plans.grid import (
    diagnostics,
    drift,
    fraud,
    network,
    profiles,
    study,
    validation,
)
from wattmill.plans.grid.balance import meter_balance
from wattmill.session import materialize
from wattmill.sources.csv_tables import load_through_csv, count_nulls
from wattmill.sources.lakehouse import Lakehouse
from wattmill.sources.tables import read_table, read_tables


def _read_metering_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return read_tables(spark, data_dir, "load_curves", "meters")


def _build_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.deviation_profiles(*_read_metering_tables(spark, data_dir))


def _build_scored_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiles.with_anomaly_score(materialize(_build_profiles(spark, data_dir)))


def _build_classified_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    return fraud.classify(
        _build_scored_profiles(spark, data_dir),
        read_table(spark, data_dir, "interventions"),
    )


def grid_loss_study_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_at: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Build all grid loss study tables and return the three-row executive summary.

    The stages are `bronze`, `silver`, `gold` and, optionally, `reports`. `start_at` and
    `stop_after` select a range of stages, for example to resume an interrupted run.
    """
    return study.GridLossPipeline(spark, data_dir, output_dir).run(start_at, stop_after)


def grid_bronze_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the study's five sources into bronze tables via CSV and return a load manifest."""
    bronze_tables = load_through_csv(
        Lakehouse(spark, output_dir), data_dir, study.SOURCES
    )
    manifest = [
        table.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(table.columns[0]).alias("distinct_ids"),
            count_nulls(table.columns).alias("null_cells"),
        )
        for name, table in zip(study.SOURCES, bronze_tables, strict=True)
    ]
    return union_by_name(manifest)


def zero_consumption_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of meters per client type that send readings but record no consumption."""
    return diagnostics.zero_consumption_by_type(*_read_metering_tables(spark, data_dir))


def client_month_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typical daily consumption by client type and month."""
    return diagnostics.client_month_profile(*_read_metering_tables(spark, data_dir))


def low_consumption_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen for suspicious meters using simple thresholds, without a model."""
    return diagnostics.low_consumption_flags(*_read_metering_tables(spark, data_dir))


def meter_deviation_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each meter's statistics and its deviation from its peer group."""
    return Lakehouse(spark, output_dir).replace(
        study.PROFILES, _build_profiles(spark, data_dir)
    )


def meter_anomaly_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write meter anomaly scores computed from eight features, flagging the top 1%."""
    return study.store_scores(
        Lakehouse(spark, output_dir), _build_scored_profiles(spark, data_dir)
    )


def meter_detection_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of meters scored by the anomaly model and the percentage flagged."""
    return profiles.detection_rate(_build_scored_profiles(spark, data_dir))


def meter_usage_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster meters into four usage patterns by consumption level and weekend usage ratio."""
    curves = read_table(spark, data_dir, "load_curves")
    return profiles.usage_clusters(_build_profiles(spark, data_dir), curves)


def meter_consumption_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each meter's consumption dropped, to identify and date recent tampering."""
    return drift.detect_consumption_drops(*_read_metering_tables(spark, data_dir))


def fraud_suspect_typing(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify meters with enough readings by likely fraud or defect, and write the suspects."""
    classified = _build_classified_meters(spark, data_dir)
    Lakehouse(spark, output_dir).replace(
        study.SUSPECTS, fraud.filter_suspects(classified)
    )
    return classified.select(*fraud.CLASSIFICATION_COLUMNS)


def fraud_suspect_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize suspects by fraud type, including agreement between the rules and the model."""
    return fraud.suspect_summary(
        fraud.filter_suspects(_build_classified_meters(spark, data_dir))
    )


def fraud_action_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the assigned team, visit priority and expected recovery for each fraud type."""
    plan = fraud.action_plan(
        fraud.filter_suspects(_build_classified_meters(spark, data_dir))
    )
    return Lakehouse(spark, output_dir).replace(study.FRAUD_PLAN, plan)


def fraud_work_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the suspects awaiting a field visit in each region, highest expected recovery first."""
    suspects = fraud.filter_suspects(_build_classified_meters(spark, data_dir))
    return fraud.work_orders(suspects, read_table(spark, data_dir, "substations"))


def fraud_field_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each fraud rule's hit rate on the meters that crews have already visited."""
    interventions = read_table(spark, data_dir, "interventions")
    return validation.field_validation(_build_profiles(spark, data_dir), interventions)


def fraud_label_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the fraud rules and the anomaly model against ground-truth audit labels."""
    labels = (
        read_table(spark, data_dir, "meter_labels").dropna().toDF("meter_id", "label")
    )
    return validation.validate_on_labels(
        *_read_metering_tables(spark, data_dir), labels
    )


def substation_meter_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank substations by the gap between delivered and metered energy."""
    tables = read_tables(
        spark, data_dir, "substation_outflows", "meter_readings", "meters"
    )
    return meter_balance(*tables)


def substation_losses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each substation's loss and load metrics, annual loss cost and risk level."""
    measurements, substations = read_tables(
        spark, data_dir, "substation_measures", "substations"
    )
    losses = network.substation_losses(measurements, substations)
    return Lakehouse(spark, output_dir).replace(study.LOSSES, losses)


def network_action_plan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the repair plan for at-risk substations, ranked by highest annual loss cost."""
    measurements, substations = read_tables(
        spark, data_dir, "substation_measures", "substations"
    )
    plan = network.action_plan(
        network.substation_losses(measurements, substations), substations
    )
    return Lakehouse(spark, output_dir).replace(study.NETWORK_PLAN, plan)
