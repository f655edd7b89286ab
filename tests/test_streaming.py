"""Tests that streams match their SQL definitions across multiple micro-batches and a mid-run restart."""

import os
from itertools import count
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from skyledger.catalog import read_sql_definition
from skyledger.jobs.load import compact_raw_table
from skyledger.sources.inputs import INPUT_SCHEMAS, stream_files
from skyledger.streaming.dry_spells import watch_dry_spells
from skyledger.streaming.history import record_loads
from skyledger.streaming.marts import (
    follow_loads,
    refresh_weekly_totals,
    weekly_totals,
)
from skyledger.streaming.responses import ingest_responses, watch_fetch_runs
from tests.brute_force import run_reference_sql
from tests.compare import assert_matches_sql, listed
from tests.odd_tables import make_edge_case_tables
from tests.rows import make_arrow_table, at, body, load, nth_day, raw_row, response_row


class LandingDirectory:
    """Landing directory for one input table, whose files are written with increasing modification times."""

    def __init__(self, spark, base_dir, table_name: str):
        self.spark = spark
        self.folder = base_dir / "landing"
        self.schema = INPUT_SCHEMAS[table_name]
        self.clock = count(1)
        self.folder.mkdir()

    def land(self, *batches: list[dict]):
        for rows in batches:
            sequence_number = next(self.clock)
            pq.write_table(
                make_arrow_table(rows, self.schema),
                self.folder / f"{sequence_number}.parquet",
            )
            os.utime(
                self.folder / f"{sequence_number}.parquet",
                (sequence_number, sequence_number),
            )
        return stream_files(
            self.spark, str(self.folder), self.schema, files_per_batch=1
        )


@pytest.fixture
def interrupted(spark, tmp_path, stop_before_publishing):
    """Run a stream, fail its second micro-batch before it publishes ``stop_at``, and restart with the remaining batches."""

    def run_with_restart(
        job, table_name: str, batches: list[list[dict]], stop_at: str, nth: int = 2
    ):
        landing = LandingDirectory(spark, tmp_path, table_name)
        stop_before_publishing(stop_at, nth)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            job(landing.land(*batches[:2]))
        return job(landing.land(*batches[2:]))

    return run_with_restart


def split_into_three_batches(table_name: str) -> list[list[dict]]:
    rows = make_edge_case_tables()[table_name]
    Random(5).shuffle(rows)
    return [rows[0::3], rows[1::3], rows[2::3] + rows[:10]]


def make_load_batches() -> list[list[dict]]:
    rows = make_edge_case_tables()["weather_loads"]
    arrival_times = sorted({row["arrived_at"] for row in rows})
    batches = arrival_times[:1], arrival_times[1:3], arrival_times[3:]
    return [[row for row in rows if row["arrived_at"] in batch] for batch in batches]


def test_ingest_handles_out_of_order_responses(warehouse, interrupted, odd_dir):
    batches = split_into_three_batches("api_responses")
    raw_table = interrupted(
        lambda stream: ingest_responses(warehouse, stream),
        "api_responses",
        batches,
        "quarantine",
    )
    assert_matches_sql(
        raw_table.read(), read_sql_definition("stream_ingest_job"), odd_dir
    )
    invalid = run_reference_sql(
        "payload_validation", odd_dir, "WHERE status <> 'ok' ORDER BY response_id"
    )
    assert listed(warehouse.quarantine.read(), "response_id", "status") == list(
        zip(invalid.response_id, invalid.status)
    )


def test_run_health_does_not_double_count_responses(warehouse, interrupted, odd_dir):
    batches = split_into_three_batches("api_responses")
    run_health = interrupted(
        lambda stream: watch_fetch_runs(warehouse, stream),
        "api_responses",
        batches,
        "run_health",
    )
    assert_matches_sql(
        run_health.read(), read_sql_definition("stream_fetch_failure_alerts"), odd_dir
    )


def test_dry_spell_watch_handles_out_of_order_rows(warehouse, interrupted, odd_dir):
    batches = split_into_three_batches("weather_daily")
    dry_spells = interrupted(
        lambda stream: watch_dry_spells(warehouse, stream),
        "weather_daily",
        batches,
        "dry_spells",
    )
    assert_matches_sql(
        dry_spells.read(), read_sql_definition("stream_dry_spell_watch"), odd_dir
    )


def test_weekly_totals_do_not_double_count_revisions(warehouse, interrupted, odd_dir):
    def run_job(stream):
        follow_loads(warehouse, stream, refresh_weekly_totals)

    interrupted(run_job, "weather_loads", make_load_batches(), "weekly_totals")
    assert_matches_sql(
        weekly_totals(warehouse).read(),
        read_sql_definition("stream_weekly_totals"),
        odd_dir,
    )


def test_weekly_totals_span_quarters_and_drop_weeks_with_no_valid_days(
    spark, warehouse, tmp_path
):
    initial_load = load(95, raw_row(90, 10.0), raw_row(91, 10.0), raw_row(97))
    stream = LandingDirectory(spark, tmp_path, "weather_loads").land(
        initial_load, [], load(96, raw_row(91, 20.0), raw_row(97, None))
    )
    follow_loads(warehouse, stream, refresh_weekly_totals)
    assert listed(
        weekly_totals(warehouse).read(), "week_start", "day_count", "avg_temp"
    ) == [(nth_day(89), 2, 15.0)]


@pytest.mark.parametrize(
    "job, second_arrival", [(record_loads, 95), (follow_loads, 94)]
)
def test_stream_fails_on_split_or_late_load(
    spark, warehouse, tmp_path, job, second_arrival
):
    stream = LandingDirectory(spark, tmp_path, "weather_loads").land(
        load(95, raw_row(90)), load(second_arrival, raw_row(91))
    )
    with pytest.raises(StreamingQueryException, match="split or out of order"):
        job(warehouse, stream)


def test_late_load_is_rejected_after_compaction(spark, warehouse, tmp_path):
    landing = LandingDirectory(spark, tmp_path, "weather_loads")
    follow_loads(warehouse, landing.land(load(95, raw_row(90)), []))
    compact_raw_table(warehouse.raw)
    with pytest.raises(StreamingQueryException, match="split or out of order"):
        follow_loads(warehouse, landing.land(load(94, raw_row(91))))


def test_redelivered_response_is_ignored_after_compaction(spark, warehouse, tmp_path):
    first, second = (
        response_row(n, body([nth_day(1)], temperature_2m_mean=[n])) for n in (1, 2)
    )
    landing = LandingDirectory(spark, tmp_path, "api_responses")
    compact_raw_table(ingest_responses(warehouse, landing.land([first, second])))
    assert listed(
        ingest_responses(warehouse, landing.land([first])).read(), "temperature_mean"
    ) == [(2.0,)]
