"""Ridge and logistic regression with predictions computed as native column expressions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    exp,
    inline,
    lit,
    log,
    struct,
    when,
)

from wattmill.operators.scaling import fit_scales

INTERCEPT = "intercept"


@dataclass(frozen=True)
class LinearModel:
    """A linear model with an intercept and one weight per feature, on the original feature scale.

    A model fitted on empty input has no intercept and predicts null.
    """

    intercept: float | None
    weights: dict[str, float]

    def prediction(self) -> Column:
        """Return the prediction expression, which is null if any feature is null."""
        terms = [col(feature) * weight for feature, weight in self.weights.items()]
        return sum(terms, lit(self.intercept).cast("double"))

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialise the intercept and weights as (`term`, `coefficient`) rows."""
        terms = [
            struct(
                lit(term).alias("term"), lit(value).cast("double").alias("coefficient")
            )
            for term, value in {INTERCEPT: self.intercept, **self.weights}.items()
        ]
        return spark.range(1, numPartitions=1).select(inline(array(*terms)))

    @classmethod
    def from_table(cls, coefficients: DataFrame) -> LinearModel:
        """Load a model from the output of `to_table`."""
        weights = dict(coefficients.select("term", "coefficient").collect())
        return cls(weights.pop(INTERCEPT), weights)


def fit_ridge(
    df: DataFrame, features: Sequence[str], label_col: str, reg_param: float
) -> LinearModel:
    """Fit a ridge regression of `label_col` on standardised `features` with L2 penalty `reg_param`.

    Constant features are excluded from the fit and get zero weight. This keeps the normal
    equations non-singular, so they are solved exactly in one distributed pass, not iteratively.
    """
    label_scale, *feature_scales = fit_scales(df, [label_col, *features])
    weights = dict.fromkeys(features, 0.0)
    non_constant_cols = [scale.column for scale in feature_scales if scale.varies]
    if not non_constant_cols or not label_scale.deviation:
        return LinearModel(label_scale.mean, weights)
    assembled = VectorAssembler(
        inputCols=non_constant_cols, outputCol="features"
    ).transform(df)
    # `LinearRegression` uses the same solver, but rescans the data for its training summary.
    glm = GeneralizedLinearRegression(
        family="gaussian", labelCol=label_col, regParam=reg_param
    )
    model = glm.fit(assembled.select("features", label_col))
    weights.update(
        zip(non_constant_cols, model.coefficients.toArray().tolist(), strict=True)
    )
    return LinearModel(model.intercept, weights)


def fit_logistic(
    df: DataFrame, features: Sequence[str], label_col: str, l2_penalty: float = 30
) -> Column:
    """Fit a logistic regression and return an expression for the positive-class probability.

    Features are standardised and must be non-null. `l2_penalty` applies to the weights but not
    the intercept, so the mean probability over `df` equals its positive rate. With a single class
    or no features, that rate is returned as a constant; empty input gives null. Coefficients are
    rounded to mask floating-point differences caused by summation order.
    """
    labelled = df.select(*features, col(label_col).cast("double").alias("label"))
    row_count, positive_rate = labelled.agg(count("*"), avg("label")).first()
    if positive_rate in (None, 0, 1) or not features:
        return lit(positive_rate).cast("double")
    assembled = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(labelled)
    # The solver scales its penalty by the sum of its working weights.
    reg_param = l2_penalty / (row_count * positive_rate * (1 - positive_rate))
    glm = GeneralizedLinearRegression(family="binomial", regParam=reg_param, tol=1e-4)
    model = glm.fit(assembled)
    weights = dict(
        zip(features, model.coefficients.toArray().round(7).tolist(), strict=True)
    )
    return 1 / (1 + exp(-LinearModel(round(model.intercept, 7), weights).prediction()))


def log_loss(probability: Column, label_col: str, eps: float = 1e-15) -> Column:
    """Return the mean log loss as an aggregate expression, clipping likelihoods below `eps`."""
    likelihood = when(col(label_col), probability).otherwise(1 - probability)
    return avg(-log(when(likelihood < eps, eps).otherwise(likelihood)))
