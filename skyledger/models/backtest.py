"""Shared helpers for fitting linear models and evaluating them on held-out data."""

import logging
from dataclasses import dataclass

from pyspark.ml import Predictor
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, count, lit, sqrt

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Backtest:
    """Held-out predictions with the model and baseline RMSE. Both errors are None if no rows were scored."""

    predictions: DataFrame
    scored_rows: int
    error: float | None
    baseline_error: float | None


def fit_linear_scorer(
    estimator: Predictor, training: DataFrame, features: list[Column], label: Column
) -> Column:
    """Fit a linear model and return its score as a column expression, or a literal zero if ``training`` is empty."""
    if training.isEmpty():
        return lit(0.0)
    vector = array_to_vector(array(*[feature.cast("double") for feature in features]))
    model = estimator.fit(
        training.select(vector.alias("features"), label.cast("double").alias("label"))
    )
    terms = [
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    ]
    return sum(terms, lit(model.intercept))


def evaluate(
    predictions: DataFrame, prediction_col: str, actual: Column, baseline: Column
) -> Backtest:
    """Compute the RMSE of ``prediction_col`` and of the baseline over the rows where ``actual`` is not null.

    Both are logged and stored in the prediction column's metadata, so they are persisted with the predictions.
    """
    metrics = predictions.agg(
        count(actual).alias("scored_rows"),
        sqrt(avg((col(prediction_col) - actual) ** 2)).alias("error"),
        sqrt(avg((baseline - actual) ** 2)).alias("baseline_error"),
    ).first()
    log.info("%s on %d held-out rows: error %s, baseline %s", prediction_col, *metrics)
    return Backtest(
        predictions.withMetadata(
            prediction_col, metrics.asDict() if metrics.scored_rows else {}
        ),
        *metrics
    )
