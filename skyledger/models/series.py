"""Lightweight per-city time series models for temperature."""

import math
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    cos,
    count,
    covar_pop,
    date_add,
    explode,
    greatest,
    lit,
    pandas_udf,
    sequence,
    sin,
    size,
    sort_array,
    sqrt,
    struct,
    var_pop,
)

from skyledger.catalog import query
from skyledger.functions.dates import years_since_2020
from skyledger.plans.staging import is_observed, read_series
from skyledger.sources.service import Horizon

# Pickle this module by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ALPHAS = np.arange(5, 101) / 100

_SERIES_PER_BLOCK = 256


def collect_temperature_series(daily_df: DataFrame) -> DataFrame:
    """Collect each city's clean daily means into a date-ordered ``series`` array, bounded in size by the date range."""
    sorted_readings = sort_array(
        collect_list(struct("weather_date", "temperature_mean"))
    )
    return daily_df.groupBy("city").agg(
        sorted_readings["temperature_mean"].alias("series")
    )


def fit_smoothing(staging: DataFrame, min_days: int = 30) -> DataFrame:
    """Find each city's exponential smoothing factor with the lowest one-step error and forecast the next day's mean."""
    series = collect_temperature_series(staging.where(is_observed())).where(
        size("series") >= min_days
    )
    smoothing_udf = pandas_udf(
        _find_best_smoothing, "alpha DOUBLE, rmse DOUBLE, next_day_mean DOUBLE"
    )
    fitted = series.withColumn("fit", smoothing_udf("series"))
    return fitted.select(
        "city", size("series").cast("long").alias("observed_days"), "fit.*"
    )


def _find_best_smoothing(series: pd.Series) -> pd.DataFrame:
    """Grid-search ``ALPHAS`` for each series.

    The recurrence is sequential in time, so it is vectorised over all alphas and a block of series instead.
    """
    indices_by_length_desc = np.argsort(-series.map(len).to_numpy())
    fits = np.empty((len(series), 3))
    for start in range(0, len(series), _SERIES_PER_BLOCK):
        block_indices = indices_by_length_desc[start : start + _SERIES_PER_BLOCK]
        fits[block_indices] = _smooth_block(series.to_numpy()[block_indices])
    return pd.DataFrame(fits, columns=["alpha", "rmse", "next_day_mean"])


def _smooth_block(series_by_length_desc: np.ndarray) -> np.ndarray:
    lengths = np.array([len(series) for series in series_by_length_desc])
    values = np.concatenate(series_by_length_desc)
    offsets = lengths.cumsum() - lengths
    levels = np.repeat(values[offsets, None], len(ALPHAS), axis=1)
    squared_errors = np.zeros_like(levels)
    for step in range(1, lengths[0]):
        num_active = np.count_nonzero(lengths > step)
        errors = values[offsets[:num_active] + step, None] - levels[:num_active]
        squared_errors[:num_active] += errors**2
        levels[:num_active] += ALPHAS * errors
    best = np.arange(len(lengths)), squared_errors.argmin(axis=1)
    return np.column_stack(
        [ALPHAS[best[1]], np.sqrt(squared_errors[best] / (lengths - 1)), levels[best]]
    )


def forecast_seasonal(
    staging: DataFrame, min_days: int = 365, horizon: int = Horizon.forecast_days
) -> DataFrame:
    """Fit a linear trend and annual seasonality per city by least squares, and forecast ``horizon`` days ahead.

    Cities with fewer than ``min_days`` observations are skipped. The fit needs only means and covariances, which Spark
    partially aggregates before the shuffle, and a 3x3 linear system per city.
    """
    terms = _seasonal_terms("weather_date")
    temperature = col("temperature_mean")
    moments = (
        staging.where(is_observed())
        .withColumns(terms)
        .groupBy("city")
        .agg(
            count("*").alias("training_days"),
            F.max("weather_date").alias("last_date"),
            avg(temperature).alias("level"),
            var_pop(temperature).alias("variance"),
            *[avg(term).alias(f"avg_{term}") for term in terms],
            *[covar_pop(term, temperature).alias(f"cov_{term}") for term in terms],
            *[
                covar_pop(a, b).alias(f"cov_{a}_{b}")
                for a in terms
                for b in terms
                if a <= b
            ],
        )
        .where(col("training_days") >= min_days)
    )
    covariance_matrix = [
        [col(f"cov_{min(a, b)}_{max(a, b)}") for b in terms] for a in terms
    ]
    slopes = _solve_3x3(covariance_matrix, [col(f"cov_{term}") for term in terms])
    fitted = moments.withColumns(
        {f"slope_{term}": slope for term, slope in zip(terms, slopes)}
    )

    explained_variance = sum(
        col(f"slope_{term}") * col(f"cov_{term}") for term in terms
    )
    deviation = sum(
        col(f"slope_{term}") * (value - col(f"avg_{term}"))
        for term, value in terms.items()
    )
    forecast_dates = sequence(date_add("last_date", 1), date_add("last_date", horizon))
    return fitted.withColumn("weather_date", explode(forecast_dates)).select(
        "city",
        "weather_date",
        (col("level") + deviation).alias("predicted_mean"),
        "training_days",
        col("slope_years").alias("trend_per_year"),
        sqrt(greatest(col("variance") - explained_variance, lit(0.0))).alias(
            "fit_rmse"
        ),
    )


def _seasonal_terms(date_col: str) -> dict[str, Column]:
    years = years_since_2020(date_col)
    return {
        "years": years,
        "sine": sin(math.tau * years),
        "cosine": cos(math.tau * years),
    }


def _solve_3x3(matrix: list[list[Column]], rhs: list[Column]) -> list[Column]:
    """Solve a symmetric 3x3 linear system using Cramer's rule."""

    def determinant(a, b, c):
        return sum(a[i] * (b[i - 2] * c[i - 1] - b[i - 1] * c[i - 2]) for i in range(3))

    return [
        determinant(*matrix[:i], rhs, *matrix[i + 1 :]) / determinant(*matrix)
        for i in range(3)
    ]


@query
def city_smoothing_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """An exponentially weighted moving average tuned for each city, with its forecast for the next day."""
    return fit_smoothing(read_series(spark, data_dir))


@query
def seasonal_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-day forecast from trend and annual seasonality, for every city with at least a year of observations."""
    return forecast_seasonal(read_series(spark, data_dir))
