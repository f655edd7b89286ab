"""Bias correction for the provider's temperature forecasts."""

from datetime import timedelta

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, log1p, zeroifnull

from skyledger.catalog import query
from skyledger.models.backtest import Backtest, evaluate, fit_linear_scorer
from skyledger.operators.versions import get_history_as_of
from skyledger.plans.history import replay_loads
from skyledger.plans.loads import read_loads
from skyledger.plans.verification import (
    forecast_error,
    join_forecasts_to_actuals,
    get_verified_forecasts,
)
from skyledger.sources.scratch import materialize

TEST_PERIOD = timedelta(days=9)

# Shrink each city's bias toward zero as if it had this many additional zero-error forecasts.
_PRIOR_FORECASTS = 2


def correct_forecasts(
    loads: DataFrame, test_period: timedelta = TEST_PERIOD
) -> Backtest:
    """Fit lead-time and city bias on the history as of the start of the test period, then correct later forecasts.

    The baseline is the uncorrected forecast. Cities absent from the training data get only the lead-time correction.
    """
    history = materialize(replay_loads(loads), "history")
    cutoff = loads.agg(F.max("arrived_at") - test_period).scalar()

    verified = get_verified_forecasts(get_history_as_of(history, cutoff))
    training = materialize(
        verified.select(
            "city", "lead_days", forecast_error("temperature_mean").alias("error")
        ),
        "errors",
    )
    # The log transform limits the correction when extrapolating beyond the lead times verified so far.
    log_lead = log1p(greatest("lead_days", lit(0)))
    lead_bias = fit_linear_scorer(
        LinearRegression(solver="normal", regParam=0.1),
        training,
        [log_lead],
        col("error"),
    )
    city_bias = training.groupBy("city").agg(
        (F.sum(col("error") - lead_bias) / (count("*") + _PRIOR_FORECASTS)).alias(
            "city_bias"
        )
    )

    forecast = col("temperature_mean")
    predictions = (
        join_forecasts_to_actuals(history.filter(col("valid_from") > cutoff))
        .join(city_bias, "city", "left")
        .select(
            "weather_id",
            "valid_from",
            forecast.alias("forecast_mean"),
            col("truth.temperature_mean").alias("observed_mean"),
            (forecast - lead_bias - zeroifnull("city_bias")).alias("corrected_mean"),
        )
    )
    return evaluate(
        predictions,
        "corrected_mean",
        col("observed_mean"),
        baseline=col("forecast_mean"),
    )


@query
def forecast_bias_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw and bias-corrected forecasts from the last nine days of loads, with the observed values."""
    return correct_forecasts(read_loads(spark, data_dir)).predictions
