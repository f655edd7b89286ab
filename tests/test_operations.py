"""Tests for daily warehouse operations: load retries, fault triage, serving, change extracts and the data dictionary."""

from datetime import timedelta

import pytest

from skyledger import schemas
from skyledger.jobs.dashboard import read_metrics_slice, query_selections_during_loads
from skyledger.jobs.dictionary import data_dictionary_job
from skyledger.jobs.fetch import Clock, fetch_and_load
from skyledger.jobs.load import create_raw_table
from skyledger.sources.service import Response, Service, build_requests
from tests.compare import row_multiset, listed
from tests.rows import at, body, make_df, load, nth_day, raw_row
from tests.stops import Stopped
from tests.test_jobs import make_loads_df


def test_daily_load_retries_in_full_logs_attempts_once_and_reports_failure(
    warehouse, stop_before_publishing
):
    now, notifications, valid_body = at(1), [], body([nth_day(1), nth_day(2)])

    def advance_clock(seconds):
        nonlocal now
        now += timedelta(seconds=seconds)

    def build_requests_with_outage(locations_df):
        """Build requests that simulate an outage for city B, except four minutes into the first day's run."""
        is_down = now != at(1) + timedelta(minutes=4)
        return build_requests(locations_df).selectExpr(
            "*", f"city = 'B' AND {is_down} AS down"
        )

    def run_daily_load() -> bool:
        service = Service(
            "test:",
            lambda request: Response(
                200, "<html>" if request.row["down"] else valid_body
            ),
        )
        locations_df = make_df(
            [{"city": city, "latitude": 1.0, "longitude": 2.0} for city in "AB"],
            schemas.LOCATIONS,
        )
        return fetch_and_load(
            warehouse,
            locations_df,
            service,
            build_requests_with_outage,
            Clock(lambda: now, advance_clock),
            notifications.append,
        )

    stop_before_publishing("fetch_attempts", nth=3)
    with pytest.raises(Stopped):
        run_daily_load()
    advance_clock(600)
    assert run_daily_load() and run_daily_load()
    now = at(2)
    assert not run_daily_load() and not run_daily_load()

    assert len(notifications) == 1 and len(warehouse.responses.keys()) == 6
    assert listed(warehouse.fetch_attempts.read()) == [
        (nth_day(day), attempt, at(day) + timedelta(minutes=2 * attempt - 2), *outcome)
        for day, attempt, *outcome in [
            (1, 1, "retry", 1, 0, 0, 0),
            (1, 2, "retry", 1, 0, 0, 0),
            (1, 3, "committed", 0, 4, 2, 4),
            (2, 1, "retry", 1, 0, 0, 4),
            (2, 2, "retry", 1, 0, 0, 4),
            (2, 3, "failed", 1, 0, 0, 4),
        ]
    ]


def test_dashboard_selection_reads_snapshot_as_of_view_time(
    warehouse, stop_before_publishing
):
    create_raw_table(
        warehouse.raw, make_df([raw_row(1, 2.0), raw_row(2, 4.0), raw_row(2, city="B")])
    )
    loads_df = make_loads_df(
        load(3, raw_row(1, 8.0)), load(4, raw_row(2, None)), load(5, raw_row(2, 0.0))
    )
    view_times = [at(3), at(3, 7), at(4, 7), None]
    selections = [
        {"filter_id": n, "cities": ["A"], "start_date": nth_day(2), "viewed_at": t}
        for n, t in enumerate(view_times)
    ]
    filters_df = make_df(selections, schemas.DASHBOARD_FILTERS)
    stop_before_publishing("metrics", nth=3)
    with pytest.raises(Stopped):
        query_selections_during_loads(warehouse, loads_df, filters_df)
    for _ in range(2):
        results = listed(
            query_selections_during_loads(warehouse, loads_df, filters_df),
            "filter_id",
            "published_at",
            "temp_ma_3d",
        )
        assert results == [(0, None, 3.0), (1, at(3, 7), 6.0), (3, at(5, 7), 4.0)]

    slice_df = read_metrics_slice(warehouse, ["A", "a"], start=nth_day(2))
    assert listed(slice_df, "city", "weather_date", "temp_ma_3d") == [
        ("A", nth_day(2), 4.0)
    ]
    assert all("/analytics/metrics/" in path for path in slice_df.inputFiles())


def test_data_dictionary_includes_empty_tables(spark, empty_dir):
    assert row_multiset(data_dictionary_job(spark, empty_dir), "row_count") == {
        (0,): 82
    }
