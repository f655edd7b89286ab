"""Next-day temperature and rain probability models, trained across all cities.

An example is an observed day whose previous day was also observed for the same city. Its features come from window
frames that end on the preceding row, and the last 60 dates are held out as the test set.
"""

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    date_sub,
    datediff,
    exp,
    greatest,
    lag,
    least,
    lit,
    log,
    radians,
    sin,
    zeroifnull,
)

from skyledger.catalog import query
from skyledger.functions.dates import years_since_2020
from skyledger.models.backtest import Backtest, evaluate, fit_linear_scorer
from skyledger.plans.metrics import city_date_window
from skyledger.plans.staging import is_dry, is_observed, read_staging
from skyledger.schemas import DAY_KEY
from skyledger.sources.scratch import materialize

TEST_DAYS = 60

# A deviation from the 7-day mean above this many degrees Celsius is more likely a faulty reading than real weather,
# so the excess gets its own coefficient.
_SPIKE_THRESHOLD = 6.0


def predict_temperature(staging: DataFrame, test_days: int = TEST_DAYS) -> Backtest:
    """Regress the day-over-day temperature change on seasonality and yesterday's deviation from moving averages.

    The baseline is a persistence forecast: the previous day's mean.
    """
    temperature = col("temperature_mean")
    moving_averages = {
        f"mean_of_{days}": avg(temperature).over(_trailing_window(days))
        for days in (2, 7, 21)
    }
    columns = {
        "actual_mean": temperature,
        "previous_mean": lag(temperature).over(city_date_window()),
        **moving_averages,
    }
    train_df, test_df = _build_train_test_sets(staging, columns, test_days)

    actual = col("actual_mean")
    previous = col("previous_mean")
    deviation = col("mean_of_7") - previous
    spike = deviation - greatest(
        least(deviation, lit(_SPIKE_THRESHOLD)), lit(-_SPIKE_THRESHOLD)
    )
    features = [
        *(col(name) - previous for name in moving_averages),
        spike,
        *_seasonal_features(),
    ]
    change = fit_linear_scorer(
        LinearRegression(solver="normal", regParam=1e-4),
        train_df,
        features,
        actual - previous,
    )

    predictions = test_df.select(
        *DAY_KEY, actual, previous, (previous + change).alias("predicted_mean")
    )
    return evaluate(predictions, "predicted_mean", actual, baseline=previous)


def predict_rain(staging: DataFrame, test_days: int = TEST_DAYS) -> Backtest:
    """Predict rain by logistic regression on yesterday's wet flag, recent and long-term wet-day rates, and seasonality.

    The baseline is the wet-day rate of the training set. Squaring the reported errors gives Brier scores.
    """
    wet = (~is_dry()).cast("double")
    expanding_window = city_date_window().rowsBetween(Window.unboundedPreceding, -1)
    lag_features = {
        "wet_yesterday": lag(wet).over(city_date_window()),
        "wet_lately": avg(wet).over(_trailing_window(14)),
        "wet_log_odds": log(
            (F.sum(wet).over(expanding_window) + 1)
            / (F.sum(1 - wet).over(expanding_window) + 1)
        ),
    }
    train_df, test_df = _build_train_test_sets(
        staging, {"is_wet": ~is_dry(), **lag_features}, test_days
    )

    label = col("is_wet").cast("double")
    features = [
        *map(col, lag_features),
        col("wet_yesterday") * col("wet_log_odds"),
        *_seasonal_features(),
    ]
    log_odds = fit_linear_scorer(
        LogisticRegression(regParam=1e-4, tol=1e-4), train_df, features, label
    )

    predictions = test_df.select(
        *DAY_KEY, "is_wet", (1 / (1 + exp(-log_odds))).alias("wet_probability")
    )
    wet_day_rate = lit(train_df.agg(avg(label)).first()[0])
    return evaluate(predictions, "wet_probability", label, baseline=wet_day_rate)


def _build_train_test_sets(
    staging: DataFrame, columns: dict[str, Column], test_days: int
) -> tuple[DataFrame, DataFrame]:
    """Build examples with the given columns and split them by date into training and test sets."""
    is_consecutive = (
        datediff("weather_date", lag("weather_date").over(city_date_window())) == 1
    )
    observed_df = staging.filter(is_observed()).withColumns(
        columns | {"is_example": is_consecutive}
    )
    observed_df = materialize(
        observed_df.select(*DAY_KEY, "latitude", "is_example", *columns), "examples"
    )

    last_date = lit(observed_df.agg(F.max("weather_date")).first()[0])
    examples = observed_df.filter("is_example")
    is_held_out = col("weather_date") > date_sub(last_date, test_days)
    return examples.filter(~is_held_out), examples.filter(is_held_out)


def _trailing_window(days: int) -> WindowSpec:
    return city_date_window().rowsBetween(-days, -1)


def _seasonal_features() -> list[Column]:
    """Return annual Fourier terms, scaled to grow towards the poles and flip sign in the southern hemisphere."""
    angle = math.tau * years_since_2020("weather_date")
    amplitude = zeroifnull(sin(radians("latitude")))
    return [amplitude * sin(angle), amplitude * cos(angle)]


@query
def next_day_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual mean temperatures for the latest 60 days, from a model trained on earlier days."""
    return predict_temperature(read_staging(spark, data_dir)).predictions


@query
def wet_day_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted rain probability for each of the latest 60 days, from a model trained on earlier days."""
    return predict_rain(read_staging(spark, data_dir)).predictions
