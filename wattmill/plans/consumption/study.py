"""Consumption medallion pipeline, with stages that exchange data through persisted tables."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wattmill.operators.regression import LinearModel
from wattmill.plans.consumption import cleaning, forecast, gold, hourly, reports
from wattmill.plans.stages import StagedPipeline
from wattmill.sources.csv_tables import load_bronze
from wattmill.sources.lakehouse import Lakehouse

SOURCES = (
    "site_readings",
    "market_prices",
    "maintenance_events",
    "weather_hours",
    "sites",
)

CLEAN_READINGS = "silver.site_readings_clean"
HOURLY_PRICES = "silver.site_hourly_prices"
ENRICHED_HOURS = "silver.site_hourly_enriched"
MODEL_COEFFICIENTS = "silver.forecast_coefficients"
PREDICTIONS = "silver.consumption_forecast"
DAILY_BY_SITE = "gold.daily_by_site"
SITE_KPIS = "gold.site_kpis"
DAILY_BY_TYPE = "gold.daily_by_type"
MONTHLY_BY_SITE = "gold.monthly_by_site"
CURTAILMENT = "gold.curtailment"
ACTIVE_ALERTS = "gold.active_alerts"
# Maps tables that grow over time to the column their partition date is derived from.
PARTITION_TIME_COLUMNS = {
    CLEAN_READINGS: "reading_time",
    **dict.fromkeys(
        (HOURLY_PRICES, ENRICHED_HOURS, PREDICTIONS, CURTAILMENT, ACTIVE_ALERTS),
        "hour_start",
    ),
    **dict.fromkeys((DAILY_BY_SITE, DAILY_BY_TYPE), "report_date"),
}


def store(lakehouse: Lakehouse, table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite and return a table, partitioned by date if listed in `PARTITION_TIME_COLUMNS`."""
    return lakehouse.replace(table_name, df, PARTITION_TIME_COLUMNS.get(table_name))


def store_enriched(lakehouse: Lakehouse, enriched: DataFrame) -> DataFrame:
    """Overwrite the enriched table, then validate its row count against the hourly table."""
    stored_hours = store(lakehouse, ENRICHED_HOURS, enriched)
    row_counts = dict(lakehouse.row_counts([HOURLY_PRICES, ENRICHED_HOURS]).collect())
    if row_counts[HOURLY_PRICES] != row_counts[ENRICHED_HOURS]:
        raise ValueError(
            f"Enrichment changed the row count, {row_counts}: is a site listed twice?"
        )
    return stored_hours


def store_forecast(lakehouse: Lakehouse, examples: DataFrame) -> DataFrame:
    """Train the model, overwrite its coefficient and prediction tables and return predictions."""
    model = forecast.train(examples)
    predictions = forecast.predict(examples, model).select(*forecast.PREDICTION_COLUMNS)
    tables = {
        PREDICTIONS: predictions,
        MODEL_COEFFICIENTS: model.to_table(lakehouse.spark),
    }
    return lakehouse.replace_all(tables, PARTITION_TIME_COLUMNS)[0]


class ConsumptionPipeline(StagedPipeline):
    """Pipeline that builds the bronze, silver, forecast and gold tables for site consumption."""

    name = "consumption"
    stages = ("bronze", "silver", "forecast", "gold", "reports")
    tables = (
        *[f"bronze.{source}" for source in SOURCES],
        *(
            CLEAN_READINGS,
            HOURLY_PRICES,
            ENRICHED_HOURS,
            MODEL_COEFFICIENTS,
            PREDICTIONS,
        ),
        *(
            DAILY_BY_SITE,
            SITE_KPIS,
            DAILY_BY_TYPE,
            MONTHLY_BY_SITE,
            CURTAILMENT,
            ACTIVE_ALERTS,
        ),
    )

    def bronze(self) -> None:
        """Load the five sources into bronze tables using their declared schemas."""
        load_bronze(self.lakehouse, self.data_dir, SOURCES)

    def silver(self) -> None:
        """Clean the readings, aggregate them by site and hour, and enrich the result."""
        lakehouse = self.lakehouse
        raw, quotes, maintenance, weather, sites = self.read_bronze(*SOURCES)
        cleaned_readings = store(
            lakehouse, CLEAN_READINGS, cleaning.clean_readings(raw)
        )
        hours = store(
            lakehouse,
            HOURLY_PRICES,
            hourly.with_prices(hourly.aggregate_site_hours(cleaned_readings), quotes),
        )
        store_enriched(lakehouse, hourly.enrich(hours, maintenance, weather, sites))

    def forecast(self) -> None:
        """Train the model on a chronological split and score all hours with complete features."""
        complete_hours = forecast.filter_complete_hours(
            self.lakehouse.read(ENRICHED_HOURS)
        )
        store_forecast(self.lakehouse, forecast.split_train_test(complete_hours))

    def gold(self) -> None:
        """Build the six gold tables from the enriched hours and the stored model."""
        lakehouse = self.lakehouse
        sites = lakehouse.read("bronze.sites")
        model = LinearModel.from_table(lakehouse.read(MODEL_COEFFICIENTS))
        hours = forecast.with_prediction(lakehouse.read(ENRICHED_HOURS), model)
        daily_metrics, *_ = lakehouse.replace_all(
            {
                DAILY_BY_SITE: gold.daily_by_site(hours, sites),
                DAILY_BY_TYPE: gold.daily_by_type(hours),
                CURTAILMENT: gold.curtailment(hours),
                ACTIVE_ALERTS: gold.active_alerts(hours),
            },
            PARTITION_TIME_COLUMNS,
        )
        lakehouse.replace_all(
            {
                SITE_KPIS: gold.site_kpis(daily_metrics, sites),
                MONTHLY_BY_SITE: gold.monthly_by_site(daily_metrics),
            }
        )

    def reports(self) -> None:
        """Build all analyst reports from the stored tables without rerunning the cleaning step."""
        raw, sites = self.read_bronze("site_readings", "sites")
        (
            cleaned_readings,
            hours,
            coefficients,
            daily_metrics,
            site_kpis,
            curtailable_hours,
        ) = map(
            self.lakehouse.read,
            (
                CLEAN_READINGS,
                ENRICHED_HOURS,
                MODEL_COEFFICIENTS,
                DAILY_BY_SITE,
                SITE_KPIS,
                CURTAILMENT,
            ),
        )
        examples = forecast.split_train_test(forecast.filter_complete_hours(hours))
        predictions = forecast.predict(examples, LinearModel.from_table(coefficients))
        self.store_reports(
            reading_quality_profile=cleaning.quality_profile(raw, cleaned_readings),
            forecast_evaluation=forecast.evaluate(predictions),
            forecast_site_accuracy=forecast.site_accuracy(predictions),
            forecast_hourly_tracking=forecast.hourly_tracking(predictions),
            forecast_worst_errors=forecast.worst_errors(predictions),
            site_consumer_ranking=reports.consumer_ranking(hours, sites),
            region_consumption_summary=reports.region_summary(hours, sites),
            site_type_hour_profile=reports.type_hour_profile(hours),
            temperature_band_profile=reports.temperature_profile(hours),
            maintenance_impact=reports.maintenance_impact(hours),
            anomaly_investigation=reports.top_anomalies(
                reports.anomalies_in_context(hours)
            ),
            curtailment_gain_waterfall=reports.gain_waterfall(curtailable_hours),
            curtailment_opportunity_matrix=reports.opportunity_matrix(
                curtailable_hours
            ),
            kpi_threshold_alerts=reports.management_alerts(hours, site_kpis),
            last_week_consumption_price=reports.consumption_and_price(
                reports.filter_last_week(daily_metrics)
            ),
            calendar_dimension=reports.build_calendar(cleaned_readings),
        )

    def result(self) -> DataFrame:
        """Build the executive summary from the stored gold tables."""
        tables = (DAILY_BY_SITE, SITE_KPIS, CURTAILMENT, ACTIVE_ALERTS)
        return gold.executive_summary(*[self.lakehouse.read(table) for table in tables])
