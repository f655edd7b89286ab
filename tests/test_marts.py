"""Validate cleaning, metrics and summary outputs against hand-computed values."""

import pytest
from pyspark.sql.functions import col, isnotnull, lit

from skyledger import schemas
from skyledger.plans.metrics import (
    build_calendar_metrics,
    build_metrics,
    update_metrics,
)
from skyledger.plans.staging import clean, clean_daily, compact_raw
from skyledger.plans.summary import build_summary
from skyledger.sources.inputs import read_input
from tests.compare import row_multiset, listed
from tests.rows import at, make_df, nth_day, raw_row


def build_metrics_from_rows(rows):
    return build_metrics(clean(make_df(rows)))


def make_ramp_rows():
    return [
        raw_row(
            i,
            i,
            2.5 if i % 10 == 0 else 0.5,
            temperature_max=i + 5,
            temperature_min=i - 5,
            is_forecast=i > 35,
        )
        for i in range(1, 39)
    ]


def test_clean_drops_invalid_rows_before_deduplicating(spark):
    temperature_range = {"temperature_max": 21.0, "temperature_min": 10.0}
    rows = [
        raw_row(1, 14.0, ingested_at=at(9, 6)),
        raw_row(1, 16.0, ingested_at=at(9, 7)),
        raw_row(1, 99.0, ingested_at=None),
        raw_row(2, None, None, **temperature_range),
        raw_row(3, None, 5.0, temperature_max=20.0),
        raw_row(4, 12.0, ingested_at=at(9, 6)),
        raw_row(4, None, ingested_at=at(9, 7)),
    ]
    assert listed(
        clean(make_df(rows)), "weather_id", "temperature_mean", "precipitation_mm"
    ) == [
        ("A|2026-01-01", 16.0, 0.0),
        ("A|2026-01-02", 15.5, 0.0),
        ("A|2026-01-04", 12.0, 0.0),
    ]


def test_clean_daily_registers_staging_view(spark, odd_dir):
    assert row_multiset(clean_daily(spark, odd_dir)) == row_multiset(
        spark.sql("SELECT * FROM staging")
    )


def test_compaction_preserves_cleaned_output_and_is_idempotent(spark, odd_dir):
    raw_df = read_input(spark, odd_dir, "weather_daily")
    assert row_multiset(clean(compact_raw(raw_df))) == row_multiset(
        clean(raw_df.repartition(7))
    )
    assert row_multiset(compact_raw(compact_raw(raw_df))) == row_multiset(
        compact_raw(raw_df)
    )


def test_window_metrics_on_linear_temperature_series(spark):
    columns = "temp_ma_3d temp_ma_7d temp_ma_30d temp_anomaly temp_anomaly_zscore rainfall_7d_mm rainfall_30d_mm"
    rows = listed(
        build_metrics_from_rows(make_ramp_rows()),
        "weather_date",
        *columns.split(),
        "dry_spell_length_days"
    )
    assert {day: rows[day - 1][1:] for day in (1, 2, 10, 14, 15, 30, 31, 38)} == {
        1: (1.0, 1.0, 1.0, None, None, 0.5, 0.5, 1),
        2: (1.5, 1.5, 1.5, None, None, 1.0, 1.0, 2),
        10: (9.0, 7.0, 5.5, None, None, 5.5, 7.0, 0),
        14: (13.0, 11.0, 7.5, None, None, 5.5, 9.0, 4),
        15: (14.0, 12.0, 8.0, 7.5, 1.79, 5.5, 9.5, 5),
        30: (29.0, 27.0, 15.5, 15.0, 1.76, 5.5, 21.0, 0),
        31: (30.0, 28.0, 16.5, 15.5, 1.76, 5.5, 21.0, 1),
        38: (37.0, 35.0, 23.5, 15.5, 1.76, 3.5, 21.0, 8),
    }


def test_labels_use_unrounded_anomaly_and_zscore_is_null_for_constant_baseline(spark):
    expected = {
        7.1: (-3.0, "Much cooler than normal"),
        9.1: (-1.0, "Cooler than normal"),
        9.104: (-1.0, "Near normal"),
        11.096: (1.0, "Near normal"),
        11.1: (1.0, "Warmer than normal"),
        13.1: (3.0, "Much warmer than normal"),
    }
    rows = [
        raw_row(day, 10.1 if day < 15 else mean, city=str(mean))
        for mean in expected
        for day in range(1, 16)
    ]
    anomalies_df = build_metrics_from_rows(rows).filter(isnotnull("temp_anomaly"))
    assert listed(
        anomalies_df,
        "temperature_mean",
        "temp_anomaly",
        "temp_anomaly_label",
        "temp_anomaly_zscore",
    ) == [
        (mean, *anomaly_and_label, None) for mean, anomaly_and_label in expected.items()
    ]


def test_dry_spell_treats_one_mm_as_wet_and_null_rain_as_dry(spark):
    rows = [
        raw_row(day, rain=rain)
        for day, rain in enumerate([0, 0.99, 1.0, 5, None, 0, 2, 0])
    ]
    dry_spells = listed(
        build_metrics_from_rows(rows), "weather_date", "dry_spell_length_days"
    )
    assert [length for _, length in dry_spells] == [1, 2, 0, 0, 1, 2, 0, 1]


def test_thresholds_are_configurable(spark):
    staging_df = clean(make_df([raw_row(1, 1.0, 2.0), raw_row(2, 3.0, 2.0)]))
    metrics_df = build_metrics(staging_df, wet_day_mm=5, min_baseline_days=1)
    assert listed(metrics_df, "dry_spell_length_days", "temp_anomaly") == [
        (1, None),
        (2, 2.0),
    ]


def test_metrics_use_row_windows_while_summary_and_calendar_metrics_use_date_ranges(
    spark,
):
    rows = [raw_row(1, 10.0, 0.5), raw_row(2, 20.0, 0.5), raw_row(31, 30.0, 0.5)]
    columns = "weather_date", "temp_ma_3d", "rainfall_30d_mm", "dry_spell_length_days"
    assert listed(build_metrics_from_rows(rows), *columns)[-1] == (
        nth_day(31),
        20.0,
        1.5,
        3,
    )
    assert listed(build_calendar_metrics(clean(make_df(rows))), *columns)[-1] == (
        nth_day(31),
        30.0,
        1.0,
        1,
    )
    summary_columns = (
        "avg_temp_30d",
        "total_rain_30d_mm",
        "dry_days_30d",
        "longest_dry_spell_30d",
    )
    assert listed(build_summary(build_metrics_from_rows(rows)), *summary_columns) == [
        (25.0, 1.0, 2, 3)
    ]


def test_summary_requires_observations_but_not_forecasts(spark):
    rows = make_ramp_rows() + [raw_row(day, city="Dry") for day in range(1, 41)]
    rows += [
        raw_row(1, city="Ahead", is_forecast=True),
        raw_row(1, city="Unflagged", is_forecast=None),
    ]
    assert listed(
        build_summary(build_metrics_from_rows(rows)),
        *schemas.column_names(schemas.SUMMARY)
    ) == [
        (
            "A",
            nth_day(35),
            35.0,
            32.0,
            15.5,
            "Much warmer than normal",
            5,
            20.5,
            40.0,
            1.0,
            21.0,
            27,
            9,
            37.0,
            43.0,
            1.5,
        ),
        (
            "Dry",
            nth_day(40),
            10.0,
            10.0,
            0.0,
            "Near normal",
            40,
            10.0,
            None,
            None,
            0.0,
            30,
            40,
            None,
            None,
            None,
        ),
    ]


@pytest.mark.parametrize(
    "change",
    [
        raw_row(205, 30.0, 9.0),
        raw_row(201, None),
        raw_row(230, 1.0),
        raw_row(210, city="New"),
    ],
    ids=["revised", "made unusable", "appended", "new city"],
)
def test_incremental_update_matches_full_rebuild_across_long_gap_and_dry_spell(
    spark, change
):
    rows_before = [
        raw_row(day, day % 7, city=city)
        for city in "AB"
        for day in (*range(60), *range(200, 220))
    ]
    rows_after = [
        row
        for row in rows_before
        if (row["city"], row["weather_date"])
        != (change["city"], change["weather_date"])
    ]
    rows_after.append(change)
    stored_df = build_metrics_from_rows(rows_before)
    is_recent = col("weather_date") >= nth_day(182)
    historical_df = stored_df.filter(~is_recent)
    updated_df = update_metrics(
        historical_df,
        stored_df.filter(is_recent),
        make_df(rows_after).filter(is_recent),
        make_df([change]),
    ).rows
    assert row_multiset(historical_df.union(updated_df)) == row_multiset(
        build_metrics_from_rows(rows_after)
    )


def test_incremental_update_preserves_other_cities_and_earlier_dates(spark):
    rows = [raw_row(day, city=city) for city in "AB" for day in range(1, 5)]
    stored_df = build_metrics_from_rows(rows).withColumn("data_type", lit("as stored"))
    updated_df = update_metrics(
        stored_df.limit(0), stored_df, make_df(rows), make_df([raw_row(3)])
    ).rows
    assert listed(
        updated_df.filter("data_type <> 'as stored'"), "city", "weather_date"
    ) == [("A", nth_day(3)), ("A", nth_day(4))]
