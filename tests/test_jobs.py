"""Tests for batch job crash recovery, idempotency and invalid input handling."""

import csv
from pathlib import Path

import pytest

from skyledger import schemas
from skyledger.functions.dates import epoch_micros
from skyledger.jobs.ingest import ingest_runs, read_new_runs, validate_responses
from skyledger.jobs.ledger import OUTCOME_COLUMNS, ledger
from skyledger.jobs.load import commit_valid_loads, create_raw_table
from tests.compare import row_multiset, listed
from tests.rows import at, body, make_df, load, nth_day, raw_row, response_row
from tests.stops import Stopped


def make_loads_df(*loads):
    return make_df([row for rows in loads for row in rows], schemas.LOADS)


def test_loads_commit_atomically_and_exactly_once_after_crash(
    warehouse, stop_before_publishing
):
    raw_table = warehouse.raw
    create_raw_table(raw_table, make_df([raw_row(1), raw_row(1)]))
    loads_df = make_loads_df(
        load(1, raw_row(1, 1.0), raw_row(2, 1.0)),
        load(2, raw_row(3), raw_row(3)),
        load(3, raw_row(4), raw_row(4), raw_row(5, city=None)),
        load(4, raw_row(2, 4.0), raw_row(200, 4.0)),
    )
    stop_before_publishing("weather_daily", nth=4)
    with pytest.raises(Stopped):
        commit_valid_loads(raw_table, loads_df)
    assert row_multiset(raw_table.read(), "temperature_mean") == {(1.0,): 3}

    for _ in range(2):
        commit_valid_loads(raw_table, loads_df)
        assert listed(ledger(raw_table.current()), "loaded_at", *OUTCOME_COLUMNS) == [
            (at(1, 7), "committed", 2, 1, 1, 3),
            (at(2, 7), "repeated_key", 2, 0, 0, 3),
            (at(3, 7), "null_key", 3, 0, 0, 3),
            (at(4, 7), "committed", 2, 1, 1, 4),
        ]
    assert row_multiset(raw_table.read(), "temperature_mean") == {(1.0,): 2, (4.0,): 2}


def test_loads_one_microsecond_apart_commit_separately(warehouse):
    arrival_times = [at(1).replace(microsecond=micros) for micros in (1, 2)]
    for num_loads in (1, 2, 2):
        commit_valid_loads(
            warehouse.raw,
            make_loads_df(
                [
                    raw_row(1, arrived_at=timestamp)
                    for timestamp in arrival_times[:num_loads]
                ]
            ),
        )
    assert listed(
        ledger(warehouse.raw.current()), "loaded_at", "inserted_keys"
    ) == list(zip(arrival_times, (1, 0)))


def make_three_run_responses():
    """Build synthetic responses for three runs, with every row duplicated. The second run has a corrupted body."""
    rows = [
        response_row(1, body([nth_day(1), nth_day(2)]), run=1),
        response_row(2, body([nth_day(1)]), run=1, city="B"),
    ]
    rows += [
        response_row(3, body([nth_day(7)]), run=2),
        response_row(4, "cut", run=2),
        response_row(5, body([nth_day(2), nth_day(3)]), run=3),
    ]
    return make_df(rows + rows, schemas.RESPONSES)


def test_ingest_rejects_entire_invalid_run_records_counts_and_notifies_on_commit(
    warehouse, stop_before_publishing
):
    notifications = []
    stop_before_publishing("weather_daily", nth=4)
    with pytest.raises(Stopped):
        ingest_runs(warehouse, make_three_run_responses(), notifications.append)
    assert warehouse.raw.read().count() == 3
    for _ in range(2):
        ingest_runs(warehouse, make_three_run_responses(), notifications.append)

    assert [version.notes["raw_rows"] for version in notifications] == [3, 4]
    outcomes = listed(ledger(warehouse.raw.current()), "loaded_at", "status")
    assert outcomes == [(at(1), "committed"), (at(2), "bad_json"), (at(3), "committed")]
    assert listed(warehouse.run_counts.read(), "ingested_at", "city", "day_rows") == [
        (at(1), None, 3),
        (at(1), "A", 2),
        (at(1), "B", 1),
        (at(3), None, 2),
        (at(3), "A", 2),
    ]


def test_incremental_ingest_skips_files_from_earlier_runs(warehouse):
    for run in (1, 2):
        warehouse.responses.append(
            make_df(
                [response_row(run, body([nth_day(run)]), run)],
                f"{schemas.RESPONSES}, attempts INT, fetched BOOLEAN",
            ),
            epoch_micros(at(run)),
        )
        assert all(
            str(epoch_micros(at(run))) in path
            for path in read_new_runs(warehouse).inputFiles()
        )
        assert ingest_runs(warehouse, read_new_runs(warehouse))
    assert (
        not read_new_runs(warehouse).inputFiles() and warehouse.raw.read().count() == 2
    )


def test_row_counts_are_consistent_for_committed_and_rejected_runs(warehouse):
    rows = [
        response_row(run, body([nth_day(1), nth_day(1)]), run) for run in (1, 2)
    ] + [response_row(3, None, 2)]
    ingest_runs(warehouse, make_df(rows, schemas.RESPONSES))
    assert listed(ledger(warehouse.raw.current()), *OUTCOME_COLUMNS) == [
        ("bad_json", 2, 0, 0, 1),
        ("committed", 2, 0, 1, 1),
    ]


def test_invalid_response_is_quarantined_once_with_its_body(warehouse):
    for _ in range(2):
        assert (
            validate_responses(warehouse.quarantine, make_three_run_responses()).count()
            == 5
        )
    assert listed(warehouse.quarantine.read(), "response_id", "status", "body") == [
        (4, "bad_json", "cut")
    ]
