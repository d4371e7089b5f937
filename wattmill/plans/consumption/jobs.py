"""Job entry points for the consumption pipeline.

Each job reads only the source tables it needs from `data_dir` and writes any output tables under
`output_dir`. `site_medallion_run` builds all tables in a single run and reuses intermediate
results.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, struct

from wattmill.operators.lookups import prefilter_by_keys
from wattmill.operators.projection import union_by_name
from wattmill.plans.consumption import (
    cleaning,
    forecast,
    gold,
    history,
    hourly,
    reports,
    study,
)
from wattmill.session import materialize
from wattmill.sources.csv_tables import load_through_csv, count_nulls
from wattmill.sources.lakehouse import Lakehouse, publish_view
from wattmill.sources.tables import read_table, read_tables
from wattmill.streaming.intake import process_new_files, unchanged

# Maps each source table to the function that enriches site hours with it.
_ENRICHMENTS = {
    "maintenance_events": hourly.with_baseline,
    "market_prices": hourly.with_prices,
    "weather_hours": hourly.with_weather,
    "sites": hourly.with_sites,
}


def _read_raw_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "site_readings")


def _build_site_hours(
    spark: SparkSession, data_dir: str, *sources: str, raw: DataFrame | None = None
) -> DataFrame:
    """Clean `raw` (default: all readings), aggregate to site hours and enrich from `sources`."""
    if raw is None:
        raw = _read_raw_readings(spark, data_dir)
    hours = hourly.aggregate_site_hours(cleaning.clean_readings(raw))
    for source in sources:
        hours = _ENRICHMENTS[source](hours, read_table(spark, data_dir, source))
    return hours


def _build_feature_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    quotes, weather = read_tables(spark, data_dir, "market_prices", "weather_hours")
    hours = hourly.with_lags(_build_site_hours(spark, data_dir, "maintenance_events"))
    return hourly.with_weather(hourly.with_prices(hours, quotes), weather)


def _build_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    complete_hours = forecast.filter_complete_hours(
        _build_feature_hours(spark, data_dir)
    )
    return forecast.split_train_test(materialize(complete_hours))


def _build_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    examples = _build_examples(spark, data_dir)
    return forecast.predict(examples, forecast.train(examples))


def _build_scored_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    report_columns = ("avg_mw", "max_mw", "max_price_eur_mwh", "is_anomaly")
    hours = materialize(
        _build_feature_hours(spark, data_dir).select(
            *hourly.SITE_HOUR_KEY, *report_columns, *forecast.FEATURES
        )
    )
    model = forecast.train(
        forecast.split_train_test(forecast.filter_complete_hours(hours))
    )
    return forecast.with_prediction(hours, model)


def _build_flexible_hours(
    spark: SparkSession, data_dir: str, *sources: str
) -> DataFrame:
    """Build priced site hours, prefiltering to flexible sites before cleaning when possible."""
    flexible_sites = read_table(spark, data_dir, "sites").filter("flexible")
    raw = prefilter_by_keys(
        _read_raw_readings(spark, data_dir), flexible_sites, "site_id"
    )
    return _build_site_hours(
        spark, data_dir, *sources, "sites", "market_prices", raw=raw
    )


def site_medallion_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    start_at: str | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the consumption pipeline and return the one-row executive summary.

    The stages are `bronze`, `silver`, `forecast`, `gold` and, optionally, `reports`. `start_at`
    and `stop_after` select a range of stages, for example to resume an interrupted run.
    """
    return study.ConsumptionPipeline(spark, data_dir, output_dir).run(
        start_at, stop_after
    )


def site_history_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    every: str | None = None,
    week: date | None = None,
) -> DataFrame:
    """Incrementally refresh the date-partitioned history and return weekly summaries per site.

    If `week` is set, only the week containing that date is read and reported. If `every` is set
    to an interval such as `1 hour`, the job keeps processing new readings until it is stopped.
    """
    job = history.SiteHistory(Lakehouse(spark, output_dir), data_dir)
    process_new_files(job, data_dir, {"site_readings": unchanged}, every)
    return job.week(week) if week else job.result()


def site_bronze_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the five sources into bronze via CSV and return row, distinct and null counts."""
    bronze_tables = load_through_csv(
        Lakehouse(spark, output_dir), data_dir, study.SOURCES
    )
    table_stats = [
        table.select(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            count_distinct(struct("*")).alias("distinct_rows"),
            count_nulls(table.columns).alias("null_cells"),
        )
        for name, table in zip(study.SOURCES, bronze_tables, strict=True)
    ]
    return union_by_name(table_stats)


def site_readings_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the readings without duplicates, error codes or outliers, and publish a SQL view."""
    cleaned_readings = cleaning.clean_readings(_read_raw_readings(spark, data_dir))
    stored_readings = study.store(
        Lakehouse(spark, output_dir), study.CLEAN_READINGS, cleaned_readings
    )
    return publish_view("site_readings_clean", stored_readings)


def reading_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the data quality of site readings before and after cleaning."""
    raw = _read_raw_readings(spark, data_dir)
    return cleaning.quality_profile(raw, cleaning.clean_readings(raw))


def reading_cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings dropped during cleaning, by site and reason."""
    return cleaning.cleaning_audit(_read_raw_readings(spark, data_dir))


def site_gap_interpolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate isolated invalid readings from the site's previous and next readings."""
    return cleaning.interpolate_gaps(_read_raw_readings(spark, data_dir))


def site_hourly_prices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each site's hourly load joined with the hourly spot price."""
    hours = _build_site_hours(spark, data_dir, "market_prices")
    return study.store(Lakehouse(spark, output_dir), study.HOURLY_PRICES, hours)


def site_hourly_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rolling seven-day baseline load for each site hour and flag anomalies."""
    hours = _build_site_hours(spark, data_dir, "maintenance_events")
    return hours.select(*hourly.SITE_HOUR_KEY, "avg_mw", *hourly.BASELINE_COLUMNS)


def site_hourly_enriched(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the enriched site hours and validate that enrichment preserved the row count."""
    lakehouse = Lakehouse(spark, output_dir)
    hours = study.store(
        lakehouse,
        study.HOURLY_PRICES,
        _build_site_hours(spark, data_dir, "market_prices"),
    )
    lookup_tables = read_tables(
        spark, data_dir, "maintenance_events", "weather_hours", "sites"
    )
    return study.store_enriched(lakehouse, hourly.enrich(hours, *lookup_tables))


def forecast_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare standardised training and test rows for any model of hourly consumption."""
    return forecast.standardise(_build_examples(spark, data_dir))


def consumption_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train the consumption forecast model and write its coefficients and predictions."""
    return study.store_forecast(
        Lakehouse(spark, output_dir), _build_examples(spark, data_dir)
    )


def forecast_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the forecast model and return its intercept and feature coefficients."""
    return forecast.train(_build_examples(spark, data_dir)).to_table(spark)


def forecast_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the model on the test set against a naive previous-day forecast."""
    return forecast.evaluate(_build_predictions(spark, data_dir))


def forecast_site_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast accuracy per site."""
    return forecast.site_accuracy(_build_predictions(spark, data_dir))


def forecast_hourly_tracking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted and actual hourly load, aggregated across all sites."""
    return forecast.hourly_tracking(_build_predictions(spark, data_dir))


def forecast_worst_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten site hours in the test set with the largest forecast errors."""
    return forecast.worst_errors(_build_predictions(spark, data_dir))


def gold_daily_by_site(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily metrics per site, the main table behind the dashboards."""
    daily_metrics = gold.daily_by_site(
        _build_scored_hours(spark, data_dir), read_table(spark, data_dir, "sites")
    )
    return study.store(Lakehouse(spark, output_dir), study.DAILY_BY_SITE, daily_metrics)


def gold_site_kpis(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each site's load factor, load factor rank, anomaly rate and forecast error."""
    sites = read_table(spark, data_dir, "sites")
    daily_metrics = gold.daily_by_site(_build_scored_hours(spark, data_dir), sites)
    return study.store(
        Lakehouse(spark, output_dir),
        study.SITE_KPIS,
        gold.site_kpis(daily_metrics, sites),
    )


def gold_daily_by_type(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily load and load factor by site type (industrial, commercial, residential)."""
    daily_metrics = gold.daily_by_type(
        _build_site_hours(spark, data_dir, "sites", "market_prices")
    )
    return study.store(Lakehouse(spark, output_dir), study.DAILY_BY_TYPE, daily_metrics)


def gold_monthly_by_site(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write monthly energy, load factor, price and anomaly metrics per site."""
    hours = _build_site_hours(spark, data_dir, "maintenance_events", "market_prices")
    daily_metrics = gold.aggregate_site_days(
        hours, "total_mwh", "avg_mw", "avg_price_eur_mwh", "anomaly_count"
    )
    monthly_metrics = gold.monthly_by_site(
        hourly.with_sites(daily_metrics, read_table(spark, data_dir, "sites"))
    )
    return study.store(
        Lakehouse(spark, output_dir), study.MONTHLY_BY_SITE, monthly_metrics
    )


def gold_curtailment(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the curtailable hours of flexible sites and their potential gain."""
    hours = _build_flexible_hours(spark, data_dir, "maintenance_events")
    return study.store(
        Lakehouse(spark, output_dir), study.CURTAILMENT, gold.curtailment(hours)
    )


def gold_active_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the site hours that trigger a load, price or forecast error alert."""
    hours = hourly.with_sites(
        _build_scored_hours(spark, data_dir), read_table(spark, data_dir, "sites")
    )
    return study.store(
        Lakehouse(spark, output_dir), study.ACTIVE_ALERTS, gold.active_alerts(hours)
    )


def site_consumer_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view that ranks sites by load, overall and within their type."""
    hours = _build_site_hours(spark, data_dir, "maintenance_events")
    ranking = reports.consumer_ranking(hours, read_table(spark, data_dir, "sites"))
    return publish_view("site_consumer_ranking", ranking)


def region_consumption_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise consumption and anomalies by region."""
    hours = _build_site_hours(spark, data_dir, "maintenance_events")
    return reports.region_summary(hours, read_table(spark, data_dir, "sites"))


def site_type_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of each site type's hourly load profile on weekdays and weekends."""
    hours = hourly.with_calendar(_build_site_hours(spark, data_dir, "sites"))
    return publish_view("site_type_hour_profile", reports.type_hour_profile(hours))


def temperature_band_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of each site's load by outdoor temperature band."""
    hours = _build_site_hours(spark, data_dir, "weather_hours", "sites")
    return publish_view("temperature_band_profile", reports.temperature_profile(hours))


def maintenance_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish a view of each site's load reduction during maintenance."""
    hours = _build_site_hours(spark, data_dir, "maintenance_events")
    return publish_view("maintenance_impact", reports.maintenance_impact(hours))


def anomaly_investigation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all anomalies as the view `consumption_anomalies` and return the 20 most severe."""
    anomalies = reports.anomalies_in_context(
        _build_site_hours(spark, data_dir, *_ENRICHMENTS)
    )
    return reports.top_anomalies(publish_view("consumption_anomalies", anomalies))


def curtailment_gain_waterfall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sites by potential curtailment gain, with a running total to show concentration."""
    return reports.gain_waterfall(
        gold.curtailable_hours(_build_flexible_hours(spark, data_dir))
    )


def curtailment_opportunity_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count high-price curtailable hours by hour of day and day of week."""
    return reports.opportunity_matrix(
        gold.curtailable_hours(_build_flexible_hours(spark, data_dir))
    )


def kpi_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for low load factors, high forecast errors, anomaly bursts and price peaks."""
    hours = _build_scored_hours(spark, data_dir)
    sites = read_table(spark, data_dir, "sites")
    site_kpis = gold.site_indicators(gold.aggregate_site_days(hours), sites)
    return reports.management_alerts(hours, site_kpis)


def last_week_consumption_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily total consumption and mean price for the latest week."""
    recent_readings = cleaning.filter_recent_days(
        _read_raw_readings(spark, data_dir), reports.DAYS_BACK
    )
    hours = _build_site_hours(spark, data_dir, "market_prices", raw=recent_readings)
    return reports.consumption_and_price(
        gold.aggregate_site_days(hours, "total_mwh", "avg_price_eur_mwh")
    )


def calendar_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the contiguous date dimension that reports use to slice the daily tables."""
    return reports.build_calendar(
        cleaning.filter_valid_readings(_read_raw_readings(spark, data_dir))
    )
