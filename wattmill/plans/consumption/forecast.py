"""Training and evaluation of one linear model that forecasts hourly consumption for all sites."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    lit,
    sqrt,
    stddev,
    try_divide,
    var_pop,
)

from wattmill.functions.numeric import percent
from wattmill.functions.rules import first_match
from wattmill.operators.holdout import TEST, TRAIN, filter_split, with_time_split
from wattmill.operators.ordering import top_n_per_group
from wattmill.operators.regression import LinearModel, fit_ridge
from wattmill.operators.scaling import fit_scales
from wattmill.plans.consumption.hourly import SITE_HOUR_KEY

log = logging.getLogger(__name__)

# Maps each feature column to its standardised column name.
FEATURES = {
    "hour_of_day": "z_hour",
    "day_of_week": "z_weekday",
    "temperature_c": "z_temperature",
    "wind_speed_ms": "z_wind",
    "lag_1d_mw": "z_lag_1d",
    "lag_7d_mw": "z_lag_7d",
    "baseline_7d_mw": "z_baseline",
    "price_eur_mwh": "z_price",
}
RIDGE_STRENGTH = 0.01
PREDICTION_COLUMNS = (*SITE_HOUR_KEY, "split_name", "avg_mw", "prediction_mw")


def filter_complete_hours(hours: DataFrame) -> DataFrame:
    """Select the key, target and feature columns, dropping rows with any missing feature."""
    return hours.select(*SITE_HOUR_KEY, "avg_mw", *FEATURES).dropna(
        subset=list(FEATURES)
    )


def split_train_test(complete_hours: DataFrame) -> DataFrame:
    """Assign a chronological train/test split, holding out the latest hours for testing."""
    return with_time_split(complete_hours, "hour_start")


def standardise(dataset: DataFrame) -> DataFrame:
    """Standardise the features of every row using training set statistics."""
    scales = fit_scales(filter_split(dataset, TRAIN), list(FEATURES))
    scaled_features = [
        scale.standardised().alias(FEATURES[scale.column]) for scale in scales
    ]
    return dataset.select(*SITE_HOUR_KEY, "split_name", "avg_mw", *scaled_features)


def train(dataset: DataFrame) -> LinearModel:
    """Fit the ridge forecast model on the training split of `dataset`."""
    model = fit_ridge(
        filter_split(dataset, TRAIN), list(FEATURES), "avg_mw", RIDGE_STRENGTH
    )
    log.info("Forecast intercept %s, weights %s", model.intercept, model.weights)
    return model


def with_prediction(hours: DataFrame, model: LinearModel) -> DataFrame:
    """Add `prediction_mw` directly, avoiding a join; rows with missing features get null."""
    return hours.withColumn("prediction_mw", model.prediction())


def predict(dataset: DataFrame, model: LinearModel) -> DataFrame:
    """Score rows with complete features; return no rows if the model was fitted on empty input."""
    return with_prediction(dataset, model).filter(lit(model.intercept is not None))


def absolute_error() -> Column:
    """Return the absolute error between actual and predicted hourly load."""
    return F.abs(col("avg_mw") - col("prediction_mw"))


def evaluate(predictions: DataFrame) -> DataFrame:
    """Compute test set error metrics and compare RMSE with a naive previous-day forecast."""
    error = absolute_error()
    naive_error = col("avg_mw") - col("lag_1d_mw")
    rmse = sqrt(avg(error * error))
    naive_rmse = sqrt(avg(naive_error * naive_error))
    r2 = 1 - try_divide(avg(error * error), var_pop("avg_mw"))
    quality = first_match(
        (r2 > 0.7, "performant"), (r2 > 0.5, "acceptable"), otherwise="faible"
    )
    return filter_split(predictions, TEST).agg(
        count("*").alias("test_rows"),
        rmse.alias("rmse"),
        avg(error).alias("mae"),
        stddev(error).alias("error_stddev"),
        F.min(error).alias("min_error"),
        F.max(error).alias("max_error"),
        r2.alias("r2"),
        quality.alias("quality"),
        naive_rmse.alias("naive_rmse"),
        percent(naive_rmse - rmse, naive_rmse).alias("improvement_pct"),
    )


def site_accuracy(predictions: DataFrame) -> DataFrame:
    """Rate each site's forecast accuracy by its MAE as a percentage of mean load."""
    mape = percent("mae_mw", "avg_actual_mw")
    quality = first_match(
        (mape < 10, "Excellent"), (mape < 20, "Bon"), otherwise="À améliorer"
    )
    return (
        predictions.groupBy("site_id")
        .agg(
            count("*").alias("prediction_count"),
            avg("avg_mw").alias("avg_actual_mw"),
            avg("prediction_mw").alias("avg_predicted_mw"),
            avg(absolute_error()).alias("mae_mw"),
            stddev(absolute_error()).alias("error_stddev_mw"),
        )
        .withColumns({"mape_pct": mape, "quality": quality})
    )


def hourly_tracking(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual total load per hour; site errors can cancel out in the total."""
    actual = F.sum("avg_mw")
    predicted = F.sum("prediction_mw")
    return predictions.groupBy("hour_start", "split_name").agg(
        count("*").alias("site_count"),
        actual.alias("actual_mw"),
        predicted.alias("predicted_mw"),
        (predicted - actual).alias("imbalance_mw"),
        avg(absolute_error()).alias("avg_site_error_mw"),
    )


def worst_errors(predictions: DataFrame, limit: int = 10) -> DataFrame:
    """Return the `limit` test rows with the largest absolute errors."""
    errors = filter_split(predictions, TEST).withColumn("error_mw", absolute_error())
    top_errors = top_n_per_group(
        errors, "error_rank", [desc("error_mw"), "hour_start", "site_id"], limit
    )
    return top_errors.select(
        *SITE_HOUR_KEY, "error_rank", "avg_mw", "prediction_mw", "error_mw"
    )
