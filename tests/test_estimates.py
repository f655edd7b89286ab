"""Validate sketches, fitted models and graph results against brute-force references or held-out data."""

from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from skyledger.models.bias import correct_forecasts
from skyledger.models.groups import (
    CLIMATE_FEATURES,
    approx_similar_cities,
    climate_clusters,
    cluster_climates,
)
from skyledger.models.next_day import predict_rain, predict_temperature
from skyledger.models.series import city_smoothing_fit, seasonal_trend_forecast
from skyledger.plans.loads import read_loads
from skyledger.plans.sketches import (
    PERCENTILE_MEASURES,
    approx_distinct_coverage,
    approx_heavy_cities,
    approx_monthly_percentiles,
    count_coverage,
    estimate_heavy_hitters,
)
from skyledger.plans.staging import clean, read_staging
from skyledger.sources.inputs import read_input
from tests.brute_force import observed_days
from tests.compare import row_multiset
from tests.rows import make_df, nth_day, raw_row


@pytest.fixture(params=["medium_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def to_pandas(df) -> pd.DataFrame:
    return df.toArrow().to_pandas(date_as_object=False)


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def test_percentile_rank_error_is_within_one_percent(spark, data_dir):
    observed_pdf = observed_days(data_dir)
    observed_pdf["month"] = observed_pdf.weather_date.dt.to_period("M").dt.start_time
    melted_pdf = observed_pdf.melt("month", PERCENTILE_MEASURES).dropna()
    values_by_group = {
        key: values.to_numpy()
        for key, values in melted_pdf.groupby(["month", "variable"]).value
    }
    estimates_pdf = to_pandas(approx_monthly_percentiles(spark, data_dir))
    actual = estimates_pdf.sort_values("percentile").groupby(["month_start", "measure"])
    assert set(actual.groups) == set(values_by_group)
    for key, group_pdf in actual:
        values = values_by_group[key]
        assert (
            list(group_pdf.percentile) == [5, 50, 95, 99]
            and group_pdf.value.is_monotonic_increasing
        )
        for row in group_pdf.itertuples():
            assert row.value_count == len(values) and row.value in values
            assert (
                100 * (values < row.value).mean() - 1
                <= row.percentile
                <= 100 * (values <= row.value).mean() + 1
            )


def test_coverage_matches_exact_counts(spark, data_dir):
    raw_pdf = pd.read_parquet(
        f"{data_dir}/weather_daily.parquet", columns=["city", "weather_date"]
    ).astype(str)
    labels = raw_pdf.weather_date.str[:7], raw_pdf.weather_date.str[:4], "all"
    by_period = pd.concat([raw_pdf.assign(period=label) for label in labels]).groupby(
        "period"
    )
    expected = {
        period: (len(pdf), pdf.city.nunique(), len(pdf.drop_duplicates()))
        for period, pdf in by_period
    }
    assert row_multiset(approx_distinct_coverage(spark, data_dir)) == Counter(
        (period, *expected[period]) for period in expected
    )


def test_coverage_is_invariant_to_duplicates_and_repartitioning(spark, medium_dir):
    raw_df = read_input(spark, medium_dir, "weather_daily")
    columns = ("period", "cities", "city_days")
    assert row_multiset(
        count_coverage(raw_df.union(raw_df).repartition(7)), *columns
    ) == row_multiset(count_coverage(raw_df), *columns)


def test_finds_all_heavy_hitter_cities(spark, data_dir):
    counts = pd.read_parquet(f"{data_dir}/weather_daily.parquet").city.value_counts()
    total = counts.sum()
    actual = approx_heavy_cities(spark, data_dir).collect()
    required = set(counts.index[counts >= 0.01 * total])
    allowed = set(counts.index[counts >= 0.008 * total])
    assert required <= {row.city for row in actual} <= allowed
    assert all(
        row.total_rows == total
        and abs(row.estimated_rows - counts[row.city]) <= 0.002 * total
        for row in actual
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    bucket = col("id") % 1000
    city = (
        when(bucket < 10, "heavy")
        .when(bucket < 17, "light")
        .otherwise(col("id").cast("string"))
    )
    (actual,) = estimate_heavy_hitters(
        spark.range(400_000).select(city.alias("city"))
    ).collect()
    assert actual.city == "heavy" and abs(actual.estimated_rows - 4000) <= 800


def test_similar_cities_approximate_exact_nearest_neighbours(spark, data_dir):
    series = observed_days(data_dir).groupby("city").temperature_mean
    profiles = {
        city: means.to_numpy()[-30:] for city, means in series if len(means) >= 30
    }
    actual = (
        to_pandas(approx_similar_cities(spark, data_dir))
        .sort_values("place")
        .groupby("city")
    )
    assert set(actual.groups) == set(profiles)
    within_tolerance = []
    for city, group_pdf in actual:
        exact_distances = {
            other: np.linalg.norm(profiles[other] - profiles[city])
            for other in profiles
            if other != city
        }
        assert list(group_pdf.place) == [1, 2, 3, 4, 5]
        assert (
            group_pdf.similar_city.is_unique
            and group_pdf.distance.is_monotonic_increasing
        )
        assert list(group_pdf.distance) == pytest.approx(
            [exact_distances[other] for other in group_pdf.similar_city]
        )
        within_tolerance += list(
            group_pdf.distance <= 1.1 * sorted(exact_distances.values())[4]
        )
    assert np.mean(within_tolerance) >= 0.9


def test_climate_clusters_converge_and_explain_half_the_variance(spark, medium_dir):
    by_city = (
        observed_days(medium_dir).eval("dry = precipitation_mm < 1").groupby("city")
    )
    means = by_city.temperature_mean
    features = pd.concat(
        [
            means.mean(),
            means.std(),
            by_city.precipitation_mm.mean(),
            by_city.dry.mean(),
        ],
        axis=1,
    )
    features = features[by_city.size() >= 60]
    clusters_pdf = (
        to_pandas(climate_clusters(spark, medium_dir)).set_index("city").sort_index()
    )
    assert list(clusters_pdf.index) == list(features.index)
    assert np.allclose(
        clusters_pdf[CLIMATE_FEATURES], features, rtol=0, atol=0.005 + 1e-9
    )

    points = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    cluster_ids = clusters_pdf.cluster_id.to_numpy()
    assert set(cluster_ids) == set(range(5))
    centroids = np.array(
        [points[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    assert (
        np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
        == cluster_ids
    ).mean() >= 0.98
    assert ((points - centroids[cluster_ids]) ** 2).sum() <= 0.5 * (points**2).sum()


@pytest.mark.parametrize(
    "means", [[10.1] * 4, [1.0, 1.0, 2.0], [0.0] * 30 + [1.0, 1.001, 1.002, 40.0]]
)
def test_cluster_count_matches_distinct_feature_vector_count(spark, means):
    rows = [
        raw_row(day, mean, city=str(city_index))
        for city_index, mean in enumerate(means)
        for day in range(60)
    ]
    assert sorted(
        row_multiset(cluster_climates(clean(make_df(rows))), "cluster_id")
    ) == [(n,) for n in range(len(set(means)))]


def test_exponential_smoothing_selects_alpha_with_lowest_rmse(spark, data_dir):
    def smooth(values, alpha):
        level, errors = values[0] + 0 * alpha, []
        for value in values[1:]:
            errors.append(value - level)
            level = level + alpha * errors[-1]
        return np.sqrt(np.mean(np.square(errors), axis=0)), level

    means_by_city = observed_days(data_dir).groupby("city").temperature_mean
    series = {city: list(means) for city, means in means_by_city if len(means) >= 30}
    actual = city_smoothing_fit(spark, data_dir).collect()
    assert sorted((row.city, row.observed_days) for row in actual) == [
        (city, len(series[city])) for city in series
    ]
    for row in actual:
        assert (row.rmse, row.next_day_mean) == pytest.approx(
            smooth(series[row.city], row.alpha)
        )
        assert row.rmse == pytest.approx(
            smooth(series[row.city], np.linspace(0.05, 1, 96))[0].min()
        )


def test_seasonal_fit_matches_ordinary_least_squares(spark, data_dir):
    def build_design_matrix(dates):
        years = (dates - pd.Timestamp("2020-01-01")).dt.days.to_numpy() / 365.25
        return np.column_stack(
            [
                np.ones_like(years),
                years,
                np.sin(2 * np.pi * years),
                np.cos(2 * np.pi * years),
            ]
        )

    series = {
        city: pdf
        for city, pdf in observed_days(data_dir).groupby("city")
        if len(pdf) >= 365
    }
    actual = (
        to_pandas(seasonal_trend_forecast(spark, data_dir))
        .sort_values("weather_date")
        .groupby("city")
    )
    assert set(actual.groups) == set(series) != set()
    for city, group_pdf in actual:
        dates, means = series[city].weather_date, series[city].temperature_mean
        coefficients = np.linalg.lstsq(build_design_matrix(dates), means)[0]
        assert list((group_pdf.weather_date - dates.max()).dt.days) == list(
            range(1, 17)
        )
        assert np.allclose(
            group_pdf.predicted_mean,
            build_design_matrix(group_pdf.weather_date) @ coefficients,
            rtol=1e-9,
        )
        expected_stats = [
            len(dates),
            coefficients[1],
            rmse(build_design_matrix(dates) @ coefficients - means),
        ]
        assert np.allclose(
            group_pdf[["training_days", "trend_per_year", "fit_rmse"]],
            expected_stats,
            rtol=1e-9,
        )


def next_day_examples(data_dir: str) -> tuple[pd.DataFrame, pd.DataFrame]:
    observed_pdf = observed_days(data_dir)
    lagged_pdf = observed_pdf.assign(
        weather_date=observed_pdf.weather_date + timedelta(1)
    )
    examples_pdf = observed_pdf.merge(
        lagged_pdf, on=["city", "weather_date"], suffixes=("", "_before")
    )
    is_held_out = (
        examples_pdf.weather_date > observed_pdf.weather_date.max() - timedelta(60)
    )
    return examples_pdf[~is_held_out], examples_pdf[is_held_out]


def test_temperature_model_beats_persistence_baseline(spark, medium_dir):
    result, (_, test_pdf) = predict_temperature(
        read_staging(spark, medium_dir)
    ), next_day_examples(medium_dir)
    joined_pdf = to_pandas(result.predictions).merge(
        test_pdf, how="outer", validate="1:1"
    )
    assert (joined_pdf.actual_mean == joined_pdf.temperature_mean).all()
    assert (joined_pdf.previous_mean == joined_pdf.temperature_mean_before).all()
    errors = [
        rmse((joined_pdf[column] - joined_pdf.actual_mean).to_numpy())
        for column in ("predicted_mean", "previous_mean")
    ]
    assert [result.error, result.baseline_error] == pytest.approx(errors)
    assert result.error <= 0.99 * result.baseline_error
    assert (
        result.predictions.schema["predicted_mean"].metadata["baseline_error"]
        == result.baseline_error
    )


def test_rain_model_beats_constant_probability_baseline(spark, medium_dir):
    result, (train_pdf, test_pdf) = predict_rain(
        read_staging(spark, medium_dir)
    ), next_day_examples(medium_dir)
    joined_pdf = to_pandas(result.predictions).merge(
        test_pdf, how="outer", validate="1:1"
    )
    assert (
        joined_pdf.is_wet == (joined_pdf.precipitation_mm >= 1)
    ).all() and joined_pdf.wet_probability.between(0, 1).all()
    errors = [
        rmse(probability - joined_pdf.is_wet)
        for probability in (
            joined_pdf.wet_probability,
            (train_pdf.precipitation_mm >= 1).mean(),
        )
    ]
    assert len(joined_pdf) == len(test_pdf) and [
        result.error,
        result.baseline_error,
    ] == pytest.approx(errors)
    assert result.error**2 <= 0.95 * result.baseline_error**2


@pytest.mark.parametrize(
    "predict, column",
    [(predict_temperature, "predicted_mean"), (predict_rain, "wet_probability")],
)
def test_predictions_do_not_leak_same_day_or_future_data(
    spark, odd_dir, predict, column
):
    staging_df = read_staging(spark, odd_dir)
    date_col = col("weather_date")
    perturbed_df = staging_df.withColumns(
        {
            name: when(date_col >= nth_day(70), 50.0).otherwise(col(name))
            for name in ("temperature_mean", "precipitation_mm")
        }
    )
    expected, actual = (
        to_pandas(
            predict(df)
            .predictions.where(date_col <= nth_day(70))
            .orderBy("city", date_col)
        )[column]
        for df in (staging_df, perturbed_df)
    )
    assert len(expected) > 0 and np.allclose(expected, actual, atol=1e-6)


@pytest.mark.parametrize("predict", [predict_temperature, predict_rain])
@pytest.mark.parametrize("days", [3, 70])
def test_models_handle_empty_or_constant_training_data(spark, predict, days):
    rows = predict(
        clean(make_df([raw_row(day, latitude=None) for day in range(days)]))
    ).predictions.collect()
    assert (
        len(rows) == min(days - 1, 60) and np.isfinite([row[-1] for row in rows]).all()
    )


def test_bias_correction_does_not_train_on_loads_after_cutoff(spark, odd_dir):
    loads_df = read_loads(spark, odd_dir)
    is_observed_after_cutoff = ~col("is_forecast") & (
        col("arrived_at").cast("date") > nth_day(96)
    )
    perturbed_df = loads_df.withColumn(
        "temperature_mean",
        when(is_observed_after_cutoff, 50.0).otherwise(col("temperature_mean")),
    )
    expected_pdf, actual_pdf = (
        to_pandas(correct_forecasts(df, timedelta(days=4)).predictions)
        for df in (loads_df, perturbed_df)
    )
    joined_pdf = expected_pdf.merge(actual_pdf, on=["weather_id", "valid_from"])
    assert (joined_pdf.corrected_mean_x != joined_pdf.forecast_mean_x).any()
    assert np.allclose(joined_pdf.corrected_mean_x, joined_pdf.corrected_mean_y)
