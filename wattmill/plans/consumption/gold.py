"""Gold tables and the executive summary for the consumption pipeline."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    month,
    struct,
    to_date,
    try_divide,
    when,
    year,
)

from wattmill.functions.numeric import null_to_zero, percent, settled
from wattmill.functions.rules import first_match, label_rank
from wattmill.operators.ordering import with_rank
from wattmill.operators.projection import union_by_name
from wattmill.plans.consumption.forecast import absolute_error
from wattmill.plans.consumption.hourly import SITE_HOUR_KEY, with_sites
from wattmill.plans.market import MarketRules
from wattmill.session import materialize

LARGE_FORECAST_ERROR_MW = 1.0
# Alert priorities, most urgent first.
CRITICAL = "CRITIQUE"
HIGH = "HAUTE"
MEDIUM = "MOYENNE"
# Used to annualise savings, since the input covers about one month.
MONTHS_PER_YEAR = 12


def _report_date() -> Column:
    return to_date("hour_start").alias("report_date")


def aggregate_site_days(hours: DataFrame, *measures: str) -> DataFrame:
    """Aggregate hourly rows by site and day, computing the given `measures` (all by default)."""
    aggregations = {
        "total_mwh": F.sum("avg_mw"),
        "avg_mw": avg("avg_mw"),
        "peak_mw": F.max("max_mw"),
        "avg_baseline_mw": avg("baseline_7d_mw"),
        "avg_predicted_mw": avg("prediction_mw"),
        "avg_prediction_error_mw": avg(absolute_error()),
        "avg_price_eur_mwh": avg("price_eur_mwh"),
        "peak_price_eur_mwh": F.max("max_price_eur_mwh"),
        "avg_temperature_c": avg("temperature_c"),
        "anomaly_count": count_if("is_anomaly"),
        "hour_count": count("*"),
    }
    agg_exprs = [aggregations[name].alias(name) for name in measures or aggregations]
    return hours.groupBy("site_id", _report_date()).agg(*agg_exprs)


def daily_by_site(scored_hours: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute daily load, baseline, forecast, price, weather and anomaly metrics per site."""
    daily = aggregate_site_days(scored_hours)
    keys = daily.columns[:2]
    measures = daily.columns[2:]
    return with_sites(daily, sites).select(*keys, "site_type", "capacity_mw", *measures)


def site_indicators(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute each site's load factor, anomaly rate and forecast error.

    Averages weight all days equally.
    """
    mean_cols = ["avg_mw", "avg_prediction_error_mw", "avg_price_eur_mwh"]
    totals = daily.groupBy("site_id").agg(
        F.sum("total_mwh").alias("total_mwh"),
        count("*").alias("day_count"),
        *[avg(name).alias(name) for name in mean_cols],
        percent(F.sum("anomaly_count"), F.sum("hour_count")).alias("anomaly_rate_pct"),
    )
    return with_sites(totals, sites).select(
        "site_id",
        "site_type",
        "region_name",
        "flexible",
        "total_mwh",
        "day_count",
        *mean_cols,
        percent("avg_mw", "capacity_mw").alias("load_factor_pct"),
        "anomaly_rate_pct",
        percent("avg_prediction_error_mw", "avg_mw").alias("prediction_error_pct"),
    )


def site_kpis(daily: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the site indicators ranked by load factor."""
    indicators = materialize(site_indicators(daily, sites))
    return with_rank(indicators, "load_factor_rank", settled("load_factor_pct"))


def daily_by_type(hours: DataFrame) -> DataFrame:
    """Compute daily load and capacity-weighted load factor per site type."""
    return hours.groupBy(_report_date(), "site_type").agg(
        F.sum("avg_mw").alias("total_mwh"),
        avg("avg_mw").alias("avg_mw"),
        F.sum("capacity_mw").alias("capacity_mwh"),
        percent(F.sum("avg_mw"), F.sum("capacity_mw")).alias("load_factor_pct"),
        avg("price_eur_mwh").alias("avg_price_eur_mwh"),
        count_distinct("site_id").alias("site_count"),
    )


def monthly_by_site(daily: DataFrame) -> DataFrame:
    """Aggregate daily rows by site and month, weighting all days equally."""
    return daily.groupBy(
        "site_id",
        year("report_date").alias("report_year"),
        month("report_date").alias("report_month"),
        "site_type",
    ).agg(
        F.sum("total_mwh").alias("total_mwh"),
        avg(percent("avg_mw", "capacity_mw")).alias("avg_load_factor_pct"),
        avg("avg_price_eur_mwh").alias("avg_price_eur_mwh"),
        F.sum("anomaly_count").alias("anomaly_count"),
    )


def curtailable_hours(
    hours: DataFrame, rules: MarketRules = MarketRules()
) -> DataFrame:
    """Keep flexible sites' hours with curtailable load, adding the potential reduction and gain."""
    potential_mw = rules.curtailable_share * col("avg_mw")
    margin = col("price_eur_mwh") - col("curtailment_price_eur_mwh")
    gain = when(settled(margin) > 0, potential_mw * margin).otherwise(0.0)
    return hours.filter(
        col("flexible") & (settled("avg_mw") > rules.min_curtailable_mw)
    ).withColumns(
        {"curtailment_potential_mw": potential_mw, "potential_gain_eur": gain}
    )


def curtailment(hours: DataFrame, rules: MarketRules = MarketRules()) -> DataFrame:
    """Return the curtailable hours with their baseline and a price-based action signal."""
    price = settled("price_eur_mwh")
    signal = first_match(
        (price > rules.very_high_price, "EFFACEMENT MAX"),
        (price > rules.high_price, "EFFACEMENT PARTIEL"),
        (price < rules.low_price, "CONSOMMER"),
        otherwise="Aucune action",
    )
    return curtailable_hours(hours, rules).select(
        *SITE_HOUR_KEY,
        "avg_mw",
        "baseline_7d_mw",
        "price_eur_mwh",
        "curtailment_price_eur_mwh",
        try_divide("avg_mw", "baseline_7d_mw").alias("ratio_vs_baseline"),
        "curtailment_potential_mw",
        "potential_gain_eur",
        signal.alias("action_signal"),
    )


def active_alerts(
    scored_hours: DataFrame, rules: MarketRules = MarketRules()
) -> DataFrame:
    """Return at most one alert per site hour; a load anomaly during a price spike is critical."""
    is_anomaly = col("is_anomaly")
    is_price_spike = settled("price_eur_mwh") > rules.very_high_price
    has_large_error = settled(absolute_error()) > LARGE_FORECAST_ERROR_MW
    alert_type = first_match(
        (is_anomaly, "Consommation anormale"),
        (is_price_spike, "Prix spot très élevé"),
        otherwise="Erreur prédiction élevée",
    )
    priority = first_match(
        (is_anomaly & is_price_spike, CRITICAL),
        (is_anomaly | is_price_spike, HIGH),
        otherwise=MEDIUM,
    )
    return (
        scored_hours.filter(is_anomaly | is_price_spike | has_large_error)
        .select(
            *SITE_HOUR_KEY,
            "site_type",
            "avg_mw",
            "baseline_7d_mw",
            "prediction_mw",
            "price_eur_mwh",
            alert_type.alias("alert_type"),
            priority.alias("priority"),
        )
        .withColumn("priority_rank", label_rank("priority", (CRITICAL, HIGH, MEDIUM)))
    )


def executive_summary(
    daily: DataFrame, kpis: DataFrame, curtailments: DataFrame, alerts: DataFrame
) -> DataFrame:
    """Aggregate four gold tables into a single-row executive summary."""
    baseline_mwh = 24 * F.sum("avg_baseline_mw")
    error = col("prediction_error_pct")
    best_predicted_site = F.min(when(error.isNotNull(), struct(error, "site_id")))[
        "site_id"
    ]
    gain = null_to_zero(F.sum("potential_gain_eur"))
    anomaly_rate = null_to_zero(percent(F.sum("anomaly_count"), F.sum("hour_count")))
    consumption = daily.agg(
        F.sum("total_mwh").alias("total_mwh"),
        F.max("peak_mw").alias("peak_mw"),
        F.sum("anomaly_count").alias("anomaly_count"),
        avg("avg_price_eur_mwh").alias("avg_price_eur_mwh"),
        F.max("peak_price_eur_mwh").alias("peak_price_eur_mwh"),
        anomaly_rate.alias("anomaly_rate_pct"),
        (null_to_zero(percent(F.sum("total_mwh"), baseline_mwh)) - 100).alias(
            "pct_vs_baseline"
        ),
    )
    performance = kpis.agg(
        avg("load_factor_pct").alias("avg_load_factor_pct"),
        avg(error).alias("avg_prediction_error_pct"),
        best_predicted_site.alias("best_predicted_site"),
    )
    savings = curtailments.agg(
        gain.alias("curtailment_gain_eur"),
        (MONTHS_PER_YEAR * gain).alias("annual_savings_eur"),
    )
    alert_counts = alerts.agg(
        count_if(col("priority") == CRITICAL).alias("critical_alerts")
    )
    # Each metric is populated in only one of the four unioned rows, so `max` picks that value.
    combined = union_by_name([consumption, performance, savings, alert_counts])
    return combined.agg(*[F.max(metric).alias(metric) for metric in combined.columns])
