"""Hand-computed query results, mostly for boundary cases. No SQL definitions are used, and all data is synthetic."""

import json
from collections import Counter
from datetime import date, timedelta

import pytest

from skyledger.catalog import named_queries
from tests.compare import row_multiset
from tests.rows import at, body, load, nth_day, raw_row, response_row, write_inputs

QUERIES = named_queries()


@pytest.fixture
def check(spark, tmp_path):
    """Run a query on the given tables and assert it returns the expected rows, optionally comparing only ``columns``."""

    def assert_query_result(
        name: str,
        expected: list[tuple],
        columns: str = "",
        where: str = "true",
        **tables,
    ) -> None:
        result_df = QUERIES[name](spark, write_inputs(tmp_path, **tables)).filter(where)
        assert row_multiset(result_df, *columns.split()) == Counter(expected)

    return assert_query_result


def series(
    city: str,
    means: list,
    rain_amounts: list | None = None,
    first: int = 1,
    **overrides,
) -> list[dict]:
    days = enumerate(zip(means, rain_amounts or [0.0] * len(means), strict=True), first)
    return [raw_row(day, mean, rain, city, **overrides) for day, (mean, rain) in days]


def place(
    city: str | None,
    latitude: float | None = 0.0,
    longitude: float = 0.0,
    region: str | None = None,
) -> dict:
    return {
        "city": city,
        "latitude": latitude,
        "longitude": longitude,
        "region_name": region,
    }


def filter_row(
    filter_id: int, cities: list | None, start=None, end=None, viewed_at=None
) -> dict:
    dates = {"start_date": start and nth_day(start), "end_date": end and nth_day(end)}
    return {"filter_id": filter_id, "cities": cities, "viewed_at": viewed_at} | dates


# Revision history of one day: two forecast versions, an observation, a late load that reverts it, a new observation,
# and finally invalid rows.
DAY_ID = "A|2026-01-10"
REVISION_LOADS = [
    *load(
        7,
        raw_row(
            10, 10.0, None, is_forecast=True, precipitation_hours=1.0, ingested_at=at(7)
        ),
    ),
    *load(
        8,
        raw_row(
            10, 10.0, 0.0, is_forecast=True, precipitation_hours=2.0, ingested_at=at(8)
        ),
    ),
    *load(
        9,
        *(
            raw_row(10, mean, 1.0, is_forecast=True, ingested_at=at(9))
            for mean in (13.0, 12.5)
        ),
    ),
    *load(11, raw_row(10, 12.0, 2.0, wind_speed_max=5.0, ingested_at=at(11))),
    *load(12, raw_row(10, 13.0, 1.0, is_forecast=True, ingested_at=at(10))),
    *load(13, raw_row(10, 11.0, 2.0, wind_speed_max=5.0, ingested_at=at(13))),
    *load(
        14, raw_row(10, None, ingested_at=at(14)), raw_row(10, 99.0, ingested_at=at(13))
    ),
    *load(15, raw_row(10, city=None)),
]


def test_invalid_row_does_not_replace_current_version(check):
    columns = "weather_id temperature_mean ingested_at valid_from versions"
    check(
        "history_current",
        [(DAY_ID, 11, at(13), at(13, 7), 5)],
        columns,
        weather_loads=REVISION_LOADS,
    )


def test_revision_trail_flags_each_transition_to_observed(check):
    temp_rain_cols = "temperature_mean,precipitation_mm"
    all_changed_cols = f"{temp_rain_cols},wind_speed_max_kmh,is_forecast"
    expected = [
        (1, None, None, None, False),
        (2, 3, 1, temp_rain_cols, False),
        (3, -1, 1, all_changed_cols, True),
    ]
    expected += [
        (4, 1, -1, all_changed_cols, False),
        (5, -2, 1, all_changed_cols, True),
    ]
    columns = "version_no mean_change rain_change changed_columns became_observed"
    check("revision_trail", expected, columns, weather_loads=REVISION_LOADS)


def test_as_of_query_at_exact_arrival_time_returns_new_version(check):
    view_times = [at(7), at(9, 7) - timedelta(microseconds=1), at(9, 7), None]
    filters = [
        filter_row(filter_id, ["A", "A", None], viewed_at=view_time)
        for filter_id, view_time in enumerate(view_times)
    ]
    filters += [filter_row(4, ["a"]), filter_row(5, ["A"], 11, 9)]
    tables = {"weather_loads": REVISION_LOADS, "dashboard_filters": filters}
    check(
        "history_as_of",
        [(1, 10), (2, 13), (3, 11)],
        "filter_id temperature_mean",
        **tables,
    )


@pytest.mark.parametrize(
    "name, expected",
    {
        "forecast_settlement": [(DAY_ID, 3, 10, 13, 3, at(11, 7), 11)],
        "load_change_report": [
            (at(7, 7), 0, 1, 0, 0, 0, 0, 0, 0),
            (at(8, 7), 0, 0, 0, 1, 0, 0, 0, 0),
            (at(9, 7), 0, 0, 1, 0, 1, 1, 0, 0),
            *((at(day, 7), 0, 0, 1, 0, 1, 1, 1, 1) for day in (11, 12, 13)),
            (at(14, 7), 1, 0, 0, 0, 0, 0, 0, 0),
        ],
        "forecast_accuracy_by_lead": [
            (3, "temperature_mean", 1, -1, 1, 1),
            (3, "precipitation_mm", 1, -2, 2, 2),
            *((lead, "temperature_mean", 1, 2, 2, 2) for lead in (0, 1)),
            *((lead, "precipitation_mm", 1, -1, 1, 1) for lead in (0, 1)),
        ],
        "rain_forecast_skill": [
            (3, 0, 1, 0, 0, 0, None),
            (1, 1, 0, 0, 0, 1, 0),
            (0, 1, 0, 0, 0, 1, 0),
        ],
        "stream_revision_alerts": [("A", nth_day(10), at(9, 7), 3, "to_wet")],
        "stream_forecast_verification": [(DAY_ID, at(11, 7), 1, 13, 12, 1)],
    }.items(),
)
def test_reports_on_single_day_revision_history(check, name, expected):
    check(name, expected, weather_loads=REVISION_LOADS)


def test_late_arriving_older_load_is_not_counted_as_revision(check):
    fetches = [(11, 11, 5.0), (13, 13, 6.5), (14, 12, 5.0), (15, 15, 6.5)]
    loads = [
        row
        for arrival, day, mean in fetches
        for row in load(arrival, raw_row(10, mean, ingested_at=at(day)))
    ]
    check(
        "observation_revisions",
        [(2, 1, 0, 0, 0), (3, 1, 1, 1, 1.5), (5, 1, 0, 0, 0)],
        weather_loads=loads,
    )


def test_scorecard_ranks_ties_equally_and_reports_earliest_max_error_date(check):
    forecasts = {
        "A": [12.0, 8.0],
        "B": [11.0, 13.0],
        "C": [10.0, 9.0],
        "Never observed": [0.0],
    }
    loads = load(
        1,
        *(
            row
            for city, means in forecasts.items()
            for row in series(city, means, is_forecast=True)
        ),
    )
    loads += load(3, *(row for city in "ABC" for row in series(city, [10.0, 10.0])))
    expected = [
        ("A", 2, 0, 2, 2, nth_day(1), 1),
        ("B", 2, 2, 2, 3, nth_day(2), 1),
        ("C", 2, -0.5, 0.5, 1, nth_day(2), 3),
    ]
    check("city_forecast_scorecard", expected, weather_loads=loads)


def test_duplicate_key_is_ambiguous_only_if_latest_rows_differ(check):
    rows = [
        raw_row(1),
        raw_row(1),
        raw_row(2),
        raw_row(2, 9.0),
        raw_row(2, 8.0, ingested_at=at(2)),
        raw_row(4),
    ]
    rows += [raw_row(3, mean, ingested_at=None) for mean in (1.0, None)]
    expected = [
        ("A", nth_day(1), 2, 1, at(1), False),
        ("A", nth_day(2), 3, 3, at(2), False),
        ("A", nth_day(3), 2, 2, None, True),
    ]
    check("check_duplicate_keys", expected, weather_daily=rows)


def test_cleaning_audit_accounts_for_every_row(check):
    rows = [
        raw_row(1, rain=None),
        raw_row(1, ingested_at=at(2)),
        raw_row(1, None, ingested_at=at(3)),
        raw_row(2, None),
    ]
    rows += [raw_row(3, None, None, temperature_min=1.0, temperature_max=2.0)]
    check("cleaning_audit", [("A", 5, 2, 1, 2, 1, 1, 1)], weather_daily=rows)


def test_city_is_stale_after_25_full_hours(check):
    rows = series("Now", [1.0] * 3, first=8, is_forecast=True, ingested_at=at(10))
    rows += [raw_row(1, city="Fresh", ingested_at=at(9, 5) + timedelta(seconds=1))]
    rows += [raw_row(1, None, city="Stale", ingested_at=at(9, 5))]
    expected = [
        ("Now", 0, "fresh", 2),
        ("Fresh", 24, "fresh", 0),
        ("Stale", 25, "stale", 0),
    ]
    expected += [("Listed", None, "never", 0)]
    tables = {"weather_daily": rows, "locations": [place("Listed"), place(None)]}
    check(
        "source_freshness",
        expected,
        "city age_hours status overdue_forecasts",
        **tables,
    )


def test_refetch_starts_at_earliest_unobserved_day_within_92_day_lookback(check):
    rows = series("Whole", [1.0] * 92, first=8, ingested_at=at(100)) + series(
        "A", [1.0] * 89, first=8
    )
    rows += [raw_row(97, is_forecast=None), raw_row(98), raw_row(99, is_forecast=True)]
    tables = {
        "weather_daily": rows,
        "locations": list(map(place, ["Whole", "A", "A", "New"])),
    }
    check(
        "refetch_plan",
        [("A", 2, nth_day(97), 3), ("New", 92, nth_day(8), 92)],
        **tables,
    )


ROWS_WITH_GAPS = [
    raw_row(1, 0.0, 0.99),
    raw_row(5, None),
    raw_row(9, 1.0),
    raw_row(18, 1.005, 1.0),
    raw_row(25, None),
]


def test_gaps_are_reported_only_between_valid_days(check):
    check(
        "date_gaps",
        [
            ("A", nth_day(2), nth_day(8), 7, True),
            ("A", nth_day(10), nth_day(17), 8, False),
        ],
        weather_daily=ROWS_WITH_GAPS,
    )


def test_seven_missing_days_are_interpolated_and_eight_are_not(check):
    expected = [
        (nth_day(1), 0, "given"),
        (nth_day(9), 1, "given"),
        (nth_day(18), 1.01, "given"),
    ]
    interpolated_means = [0.13, 0.25, 0.38, 0.5, 0.63, 0.75, 0.88]
    expected += [
        (nth_day(day), mean, "interpolated")
        for day, mean in enumerate(interpolated_means, 2)
    ]
    expected += [(nth_day(day), None, "missing") for day in range(10, 18)]
    check(
        "gap_filled_series",
        expected,
        "weather_date temperature_mean origin",
        weather_daily=ROWS_WITH_GAPS,
    )


def test_stuck_readings_require_five_consecutive_identical_observed_days(check):
    rows = series("Five", [1.0, *[2.0] * 5, *[3.0] * 4]) + series(
        "Gap", [2.0, 2.0, 2.0, None, 2.0, 2.0]
    )
    rows += series("Flag", [2.0] * 4) + [raw_row(5, 2.0, city="Flag", is_forecast=None)]
    rows += series("Maximum", [2.0] * 4) + [
        raw_row(5, 2.0, city="Maximum", temperature_max=3.0)
    ]
    check(
        "stuck_readings", [("Five", nth_day(2), nth_day(6), 5, 2)], weather_daily=rows
    )


def test_outlier_requires_ten_degree_deviation_from_median_of_at_least_two_neighbours(
    check,
):
    rows = (
        series("A", [20.0, 19.99, 50.0])
        + series("B", [9.0, 9.0, 0.0])
        + series("C", [11.0, 11.0, None])
    )
    tables = {
        "weather_daily": rows,
        "locations": [place(city, i / 100) for i, city in enumerate("ABC")],
    }
    check("neighbour_outliers", [("A", nth_day(1), 20, 2, 10, 10)], **tables)


# Ten days (27 December to 5 January) across each of two year boundaries: first 9 °C and dry, then 11 °C with 1 mm of rain.
YEAR_BOUNDARY_ROWS = series("A", [9.0] * 10, first=-369) + series(
    "A", [11.0] * 10, [1.0] * 10, first=-4
)


def test_climate_normals_window_wraps_around_end_of_leap_year(check):
    expected = [("A", day, 20, 10, 1.03, 0.5) for day in (364, 365, 366, 1, 2, 3)]
    check("climate_normals", expected, weather_daily=YEAR_BOUNDARY_ROWS)


def test_departure_uses_rounded_normal_and_is_null_when_normal_is_missing(check):
    expected = [(nth_day(3), 10, 1, 0.97, 0.5), (nth_day(4), None, None, None, None)]
    columns = (
        "weather_date normal_temp temp_departure departure_zscore rain_departure_mm"
    )
    predicate = "weather_date IN ('2026-01-03', '2026-01-04')"
    check(
        "departure_from_normal",
        expected,
        columns,
        predicate,
        weather_daily=YEAR_BOUNDARY_ROWS,
    )


def test_record_day_requires_30_prior_values_for_month_and_excludes_ties(check):
    rain_amounts = [0.0, 5.0, *[0.0] * 27, 6.0, 6.0]
    rows = series("A", [1.0] * 31, rain_amounts, first=-364)
    rows += [raw_row(1, rain=7.0, temperature_max=40.0), raw_row(32, rain=9.0)]
    check(
        "record_days",
        [("A", nth_day(1), "rain", 7, 6, date(2025, 1, 30))],
        weather_daily=rows,
    )


def test_dashboard_metrics_are_computed_before_date_filter(check):
    rows = series("A", [1.0, 2.0, 3.0], [2.0, 0.0, 0.5]) + [
        raw_row(9, 10.0, 0.25, is_forecast=True),
        raw_row(10),
    ]
    metrics = {
        "temperature_mean": 10,
        "temp_ma_3d": 5,
        "temp_ma_7d": 4,
        "temp_ma_30d": 4,
    }
    metrics |= {
        "rainfall_7d_mm": 2.75,
        "rainfall_30d_mm": 2.75,
        "dry_spell_length_days": 3,
    }
    filters = [filter_row(1, ["A", "A", None, "a"], 9, 9), filter_row(2, ["A"], 9, 1)]
    filters += [filter_row(3, []), filter_row(4, None)]
    expected = [
        (1, "A", nth_day(9), metric, "Forecast", value)
        for metric, value in metrics.items()
    ]
    check("dashboard_series", expected, weather_daily=rows, dashboard_filters=filters)


def test_city_correlation_requires_three_paired_anomalies(check):
    rows = series("a", [0.0] * 14 + [1.0, 5.0, 3.0], [1.0] * 17) + series(
        "B", [0.0] * 14 + [-1.0, -5.0, -3.0, 7.0]
    )
    filters = [
        filter_row(1, ["a", "B"], 15),
        filter_row(2, ["B", "a"], 16),
        filter_row(3, ["a", "B"], 18),
    ]
    expected = [
        (1, "B", "a", 3, -6, -3, 3, 0, -1),
        (2, "B", "a", 2, -8, -2, 2, 0, None),
    ]
    check("city_comparison", expected, weather_daily=rows, dashboard_filters=filters)


def test_rollups_count_only_observed_days_and_week_spans_year_boundary(check):
    rows = [
        raw_row(0, 1.0, 1.0, temperature_max=3.0),
        raw_row(4, 2.01, 0.5),
        raw_row(5, is_forecast=None),
    ]
    dec_metrics = (1, 1, 3, None, 1, 0)
    jan_metrics = (1, 2.01, None, None, 0.5, 1)
    expected = [
        ("A", "week", nth_day(-2), 2, 1.51, 3, None, 1.5, 1),
        ("A", "month", date(2025, 12, 1), *dec_metrics),
    ]
    expected += [
        ("A", "year", date(2025, 1, 1), *dec_metrics),
        ("A", "month", nth_day(1), *jan_metrics),
        ("A", "year", nth_day(1), *jan_metrics),
    ]
    check("period_rollups", expected, weather_daily=rows)


def test_city_counts_once_per_region_and_unlisted_city_has_null_region(check):
    rows = [
        raw_row(1, 1.0),
        raw_row(1, 2.0, 3.0, "B", is_forecast=True),
        raw_row(1, 7.0, city="Unlisted"),
    ]
    locations = [
        place("A", region=region) for region in ("North", "North", "West", None)
    ] + [place("B", region="North")]
    expected = [
        ("North", nth_day(1), 2, 1, 1, 1.5, 1.5, None, 1),
        ("West", nth_day(1), 1, 0, 1, 1, 0, None, 1),
    ]
    expected += [(None, nth_day(1), 1, 0, 1, 7, 0, None, 1)]
    check("region_daily_rollup", expected, weather_daily=rows, locations=locations)


def test_anomaly_labels_change_exactly_at_one_and_three_degrees(check):
    label_indices = {"3": 0, "1": 1, "0.996": 2, "-1": 3, "-3": 4}
    rows = [
        row
        for anomaly in label_indices
        for row in series(anomaly, [0.0] * 14 + [float(anomaly)])
    ]
    expected = [
        (anomaly, nth_day(1), *(int(i == label_index) for i in range(5)), 14)
        for anomaly, label_index in label_indices.items()
    ]
    check("anomaly_label_mix", expected, weather_daily=rows)


def test_leaderboard_keeps_top_ten_per_side_and_breaks_ties_by_name(check):
    latest_means = dict.fromkeys("ABCDEFGHIJ", 2.0) | {
        "z": 3.0,
        "cold": -1.0,
        "normal": 0.0,
    }
    rows = [
        row
        for city, latest_mean in latest_means.items()
        for row in series(city, [1.0, -1.0] * 7 + [latest_mean])
    ]
    expected = [("warm", 1, "z", 2.89), ("cold", 1, "cold", -0.96)]
    expected += [("warm", rank, city, 1.93) for rank, city in enumerate("ABCDEFGHI", 2)]
    check(
        "anomaly_leaderboard",
        expected,
        "side place city temp_anomaly_zscore",
        weather_daily=rows,
    )


def test_baseline_window_covers_up_to_30_preceding_rows(check):
    expected = [
        (nth_day(1), 0, None, None),
        (nth_day(2), 1, 31, None),
        (nth_day(3), 2, 16, 21.21),
    ]
    expected += [(nth_day(31), 30, 2, 5.48), (nth_day(32), 30, 1, 0)]
    columns = "weather_date baseline_days temp_baseline_30d temp_stddev_30d"
    predicate = "baseline_days IN (0, 1, 2, 30)"
    check(
        "anomaly_baseline",
        expected,
        columns,
        predicate,
        weather_daily=series("A", [31.0] + [1.0] * 31),
    )


def test_outlook_breaks_ties_by_earliest_date_and_includes_ongoing_dry_spell(check):
    rows = series("A", [0.0, 0.0]) + [raw_row(1, city="B", is_forecast=True)]
    rows += series(
        "A",
        [1.0, 2.0, 2.0],
        [0.99, 1.0, 2.0],
        first=3,
        is_forecast=True,
        temperature_max=9.0,
    )
    expected = [
        ("A", 3, nth_day(3), nth_day(5), 1.67, 3.99, 9, nth_day(3), nth_day(4), 3)
    ]
    expected += [("B", 1, nth_day(1), nth_day(1), 10, 0, None, None, None, 1)]
    check("forecast_outlook", expected, weather_daily=rows)


def test_30_day_window_ending_march_first_starts_in_january(check):
    rows = [
        raw_row(30, 1.0),
        raw_row(31, 2.0),
        raw_row(60, 6.0, 1.0),
        raw_row(61, is_forecast=True),
    ]
    columns = "as_of_date dry_spell_length_days avg_temp_30d total_rain_30d_mm dry_days_30d longest_dry_spell_30d"
    check(
        "summary_backfill",
        [(nth_day(31), 2, 1.5, 0, 2, 2), (nth_day(60), 0, 4, 1, 1, 2)],
        columns,
        weather_daily=rows,
    )


def test_dry_spell_ends_at_one_millimetre_but_not_at_date_gap(check):
    rows = series(
        "A", [1.0, None, 1.0, 1.0, 1.0, 1.0, 1.0], [0.0, 9.0, 0.99, 1.0, None, 2.0, 0.0]
    )
    expected = [
        ("A", nth_day(1), nth_day(3), 2, 0, 1, 1),
        ("A", nth_day(5), nth_day(5), 1, 0, 2, 3),
        ("A", nth_day(7), nth_day(8), 2, 1, None, 1),
    ]
    check(
        "dry_spell_episodes",
        expected,
        weather_daily=[*rows, raw_row(8, is_forecast=True)],
    )


def test_anomaly_episode_requires_three_consecutive_dates(check):
    rows = series("Cold", [0.0] * 30 + [-30.0, -31.0, -12.0]) + series(
        "Gap", [0.0] * 30 + [30.0, 30.0, None, 30.0]
    )
    check(
        "anomaly_episodes",
        [("Cold", nth_day(31), nth_day(33), "cold", 3, -30, nth_day(31))],
        weather_daily=rows,
    )


def test_units_are_compared_exactly_in_loadable_responses_only(check):
    def build_body_with_units(**units) -> str:
        return json.dumps(json.loads(body([])) | {"daily_units": units})

    bad_units_body = build_body_with_units(
        temperature_2m_max="°C",
        precipitation_sum="MM",
        precipitation_hours=1,
        wind_speed_10m_max=None,
    )
    rows = [
        response_row(1, bad_units_body, 3),
        response_row(1, bad_units_body, 3),
        response_row(2, bad_units_body, 2),
        response_row(3, bad_units_body, 1, "B", status=500),
    ]
    check(
        "check_accepted_units",
        [("precipitation_sum", "MM", 2, 1, at(2))],
        api_responses=rows,
    )


def test_coverage_reports_latest_prior_load_containing_city(check):
    unlisted_row = raw_row(1, city="a")
    loads = (
        load(1, unlisted_row, unlisted_row)
        + load(2, raw_row(1), unlisted_row)
        + load(3, raw_row(1, city=None))
    )
    expected = [
        (at(1, 7), "A", "missing", 0, None),
        (at(3, 7), "A", "missing", 0, at(2, 7)),
    ]
    expected += [
        (at(1, 7), "a", "unlisted", 2, None),
        (at(2, 7), "a", "unlisted", 1, at(1, 7)),
    ]
    check(
        "load_coverage",
        expected,
        weather_loads=loads,
        locations=[place("A"), place("A"), place(None)],
    )


def test_not_null_check_fails_only_for_null_keys(check):
    loads = load(
        1,
        raw_row(1, None, city=None),
        raw_row(1, None, city=""),
        raw_row(1),
        raw_row(1),
    )
    expected = [
        ("city", 1, 0.25, False),
        ("weather_date", 0, 0, True),
        ("temperature_mean", 2, 0.5, True),
    ]
    columns = "column_name null_rows null_share passed"
    predicate = "required OR column_name = 'temperature_mean'"
    check("check_not_null", expected, columns, predicate, weather_loads=loads)


def test_location_move_requires_one_kilometre_shift_from_previous_load(check):
    # A hundredth of a degree of latitude is 1,112 m.
    latitudes = [0, 0.008, 0.016, 0.026]
    loads = [
        row
        for day, latitude in enumerate(latitudes, 1)
        for row in load(day, raw_row(1, latitude=latitude))
    ]
    check(
        "location_moves",
        [(at(4, 7), 0.016, 1112)],
        "arrived_at from_latitude distance_m",
        weather_loads=loads,
    )


def test_registry_merge_upserts_latest_valid_submission_per_city(check):
    def make_submission(list_id: int, day: int, *entries: tuple[str, float]) -> dict:
        return {
            "list_id": list_id,
            "submitted_at": at(day),
            "body": json.dumps([place(*entry) for entry in entries]),
        }

    submissions = [
        make_submission(9, 1, ("A", 1)),
        make_submission(1, 2, ("A", 2)),
        make_submission(2, 2, ("A", 3), ("A", 4), ("A", 91)),
    ]
    submissions += [make_submission(3, 1, ("B", 6), ("b", 0), ("C", 0))]
    locations = [
        place("A", region="North"),
        place("B", 5.0, region="South"),
        place("B", 6.0),
        place("C", None),
    ]
    expected = [
        ("A", 4, "North", "moved"),
        ("B", 6, None, "kept"),
        ("b", 0, None, "added"),
        ("C", 0, None, "moved"),
    ]
    columns = "city latitude region_name action"
    check(
        "location_registry_merge",
        expected,
        columns,
        locations=locations,
        location_lists=submissions,
    )


def test_location_audit_detects_each_problem_type(check):
    composed = "S\N{LATIN SMALL LETTER E WITH ACUTE}r"
    decomposed = " SE\N{COMBINING ACUTE ACCENT}R"
    locations = [
        place(None, 90, 180),
        place("A", 90, 180),
        place("A", 90, 180, "North"),
        place("A", 91),
        place("Z", 91),
    ]
    locations += [
        place("B"),
        place("C"),
        place("D"),
        place(composed, 1),
        place(decomposed, 2),
        place("Ser", 3),
    ]
    expected = [
        (None, 90, "no_city", None),
        ("A", 90, "repeated", None),
        ("A", 90, "several_sites", None),
    ]
    expected += [
        ("A", 91, "several_sites", None),
        *((city, 91, "bad_coordinates", None) for city in "AZ"),
    ]
    expected += [
        ("B", 0, "shared_site", "C"),
        ("C", 0, "shared_site", "B"),
        ("D", 0, "shared_site", "B"),
    ]
    expected += [
        (composed, 1, "lookalike_name", decomposed),
        (decomposed, 2, "lookalike_name", composed),
    ]
    check(
        "location_audit",
        expected,
        "city latitude problem other_city",
        locations=locations,
    )


RESPONSE_ROWS = [
    response_row(9, body([nth_day(1), nth_day(2)], temperature_2m_mean=[1, 1]), run=1),
    *[
        response_row(
            2, body([nth_day(2), nth_day(3)], temperature_2m_mean=[2, 2]), run=2
        )
    ]
    * 2,
    response_row(
        3, body([nth_day(3), nth_day(3)], temperature_2m_mean=[3, None]), run=2
    ),
    response_row(4, "cut", run=2),
    response_row(5, body([nth_day(1)]), run=2, status=400),
]


def test_stream_ingest_keeps_latest_record_per_day_and_skips_invalid_responses(check):
    expected = [
        (nth_day(1), 1, False),
        (nth_day(2), 2, False),
        (nth_day(3), None, True),
    ]
    check(
        "stream_ingest_job",
        expected,
        "weather_date temperature_mean is_forecast",
        api_responses=RESPONSE_ROWS,
    )


def test_fetch_failure_alerts_deduplicate_responses(check):
    expected = [(at(1), 1, 0, 0, 0, False), (at(2), 4, 1, 1, 0.5, True)]
    check("stream_fetch_failure_alerts", expected, api_responses=RESPONSE_ROWS)


def test_revised_baseline_removes_day_from_anomaly_watch(check):
    rows = [
        row
        for city in "AB"
        for row in [
            *series(city, [0.0] * 14),
            raw_row(15, 3.0, city=city, is_forecast=True),
        ]
    ]
    expected = [("A", nth_day(15), 3, 3, None, "Much warmer than normal")]
    check(
        "stream_anomaly_watch",
        expected,
        weather_daily=rows,
        weather_loads=load(14, raw_row(1, 0.14, city="B")),
    )


def test_current_dry_spell_spans_year_boundary_and_ignores_later_forecasts(check):
    rows = [
        raw_row(-40, rain=1.0),
        raw_row(-1, is_forecast=None),
        raw_row(2),
        raw_row(3, rain=9.0, is_forecast=True),
    ]
    rows += [raw_row(2, rain=5.0, ingested_at=None), raw_row(1, rain=1.0, city="Wet")]
    rows += [raw_row(1, city="C", is_forecast=True)]
    expected = [
        ("A", nth_day(2), nth_day(-40), 2, nth_day(-1)),
        ("Wet", nth_day(1), nth_day(1), 0, None),
    ]
    check("stream_dry_spell_watch", expected, weather_daily=rows)
