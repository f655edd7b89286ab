"""Tests for payload parsing, the service client, published tables, extracts and scratch storage."""

import io
import json
import tempfile
import time
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from random import Random
from urllib.error import HTTPError
from urllib.response import addinfourl

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import count_if

from skyledger import schemas
from skyledger.jobs.fetch import fetch_and_land
from skyledger.jobs.load import merge_days
from skyledger.plans.locations import parse_location_lists
from skyledger.sources import service
from skyledger.sources.payloads import decode, flatten
from skyledger.sources.scratch import materialize, create_scratch_dir
from skyledger.sources.service import (
    Response,
    Horizon,
    Request,
    Service,
    build_requests,
)
from tests.compare import row_multiset, listed
from tests.rows import at, body, make_df, nth_day, raw_row, response_row

DAYS = [nth_day(9), nth_day(10), nth_day(11)]


def test_current_local_date_is_not_flagged_as_forecast(spark):
    expected_by_offset = {-25200: 2, -21600: 1, None: 1, 64799.5: 1, 64800: 0, 1e300: 0}
    rows = [
        response_row(n, body(DAYS, offset), run=10)
        for n, offset in enumerate(expected_by_offset)
    ]
    forecast_counts_df = (
        flatten(decode(make_df(rows, schemas.RESPONSES)))
        .groupBy("response_id")
        .agg(count_if("is_forecast"))
    )
    assert sorted(map(tuple, forecast_counts_df.collect())) == list(
        enumerate(expected_by_offset.values())
    )


def test_decode_assigns_status_for_each_payload_error(spark):
    # These response bodies are synthetic and deliberately corrupted.
    valid_body = body(DAYS)
    bodies_by_status = {
        "ok": [
            f" {valid_body}\n",
            valid_body.replace("{", '{"utc_offset_seconds": "x", ', 1),
            body(DAYS, precipitation_sum=[1] * 4),
        ],
        "bad_json": [
            *(
                valid_body.replace(old, new)
                for old, new in (('"', "'"), ("1.0", "NaN"), ("1.0", "01"))
            ),
            *(valid_body * 2, f"{valid_body},", "7"),
            *(
                f'{valid_body},"x":1',
                f'{valid_body}, "hourly": {{"time": []}}',
                f'{{}},"document":{valid_body}',
                f'{valid_body},{{}}],"x":[1',
            ),
        ],
        "no_daily": [
            json.dumps({"daily": json.dumps({"time": []})}),
            valid_body.replace("daily", "Daily"),
        ],
        "short_array": [
            body(DAYS, precipitation_sum=[1, 2]),
            body(["x"], precipitation_sum="[1]"),
        ],
        "bad_date": [
            body([text])
            for text in (
                "2025-02-29",
                "2026-01-01\n",
                " 2026-01-01",
                "0000-01-01",
                "２０２６-01-01",
            )
        ],
        "bad_value": [
            valid_body.replace("1.0", "1e999"),
            *(
                body([nth_day(1)], precipitation_sum=[value])
                for value in ("NaN", "", [1], "1d")
            ),
        ],
    }
    cases = [
        (text, status) for status, texts in bodies_by_status.items() for text in texts
    ]
    decoded_df = decode(
        make_df(
            [response_row(n, text) for n, (text, _) in enumerate(cases)],
            schemas.RESPONSES,
        )
    )
    assert [
        (cases[n][0], status)
        for n, status in listed(decoded_df, "response_id", "status")
    ] == cases


def test_json_validation_matches_python_parser_on_fuzzed_input(spark):
    # These JSON strings are synthetic and deliberately corrupted.
    rng = Random(4)
    locations_json = '[{"city": "A", "latitude": 1, "longitude": 2}]'
    insertions = [
        *'{}[],:" \\',
        ',"x":1',
        '],"x":[1',
        '},{"x":1',
        ",[]",
        ",{}",
        "null",
        "//",
        "\0",
    ]

    def corrupt(text: str) -> str:
        for _ in range(rng.randint(1, 2)):
            position = rng.choice([0, len(text), rng.randrange(len(text))])
            text = (
                text[:position]
                + rng.choice(insertions)
                + text[position + rng.choice([0, 0, 1, 5]) :]
            )
        return text

    def parses_as(expected_type: type, text: str) -> bool:
        try:
            return isinstance(json.loads(text), expected_type)
        except ValueError:
            return False

    bodies = [corrupt(body(DAYS)) for _ in range(3000)]
    decoded_df = decode(
        make_df(
            [response_row(n, text) for n, text in enumerate(bodies)], schemas.RESPONSES
        )
    )
    accepted = {
        bodies[n]
        for n, status in listed(decoded_df, "response_id", "status")
        if status != "bad_json"
    }
    assert accepted == {text for text in bodies if parses_as(dict, text)}

    location_lists = [
        f'{locations_json},"x":1',
        *(corrupt(locations_json) for _ in range(3000)),
    ]
    entries_df = parse_location_lists(
        make_df(
            [{"list_id": n, "body": text} for n, text in enumerate(location_lists)],
            schemas.LOCATION_LISTS,
        )
    )
    rejected = {
        location_lists[n]
        for n, status in listed(entries_df, "list_id", "status")
        if status == "bad_list"
    }
    assert rejected == {text for text in location_lists if not parses_as(list, text)}


def test_location_list_uses_last_value_for_duplicate_json_key(spark):
    text = '[{"city": "Old", "latitude": 1, "longitude": 2, "city": "New"}, 7, {"city": "Text", "latitude": "1"}]'
    entries_df = parse_location_lists(
        make_df([{"list_id": 1, "body": text}], schemas.LOCATION_LISTS)
    )
    assert listed(entries_df, "entry_index", "city", "latitude", "status") == [
        (0, "New", 1.0, "ok"),
        (1, None, None, "no_city"),
        (2, "Text", None, "bad_coordinates"),
    ]


def test_fetch_retries_is_idempotent_and_reports_failure(spark, warehouse, tmp_path):
    call_log_path = tmp_path / "calls"

    def flaky_transport(request):
        """Simulate a service that succeeds once the attempt number reaches the location's latitude."""
        with call_log_path.open("a") as log_file:
            log_file.write(f"{request.url} {request.timeout_s}\n")
        if request.attempt >= request.parameters["latitude"]:
            return Response(200, json.dumps(request.parameters))
        if request.attempt == 1:
            raise TimeoutError
        return Response(503, "busy")

    locations = [
        {"city": "A", "latitude": float(n), "longitude": 0.0} for n in (1, 1, 3, 4)
    ] + [{"city": "Nowhere"}]
    requests_df = build_requests(
        make_df(locations, schemas.LOCATIONS), Horizon(past_days=7)
    )
    fake_service = Service("test:", flaky_transport, retry_delay_s=0)
    for _ in range(2):
        run = fetch_and_land(
            warehouse.responses, requests_df, fake_service, at(1).replace(microsecond=9)
        )
        assert (run.failed, run.locations, run.unfetched) == (True, 3, 1)
        assert listed(
            run.responses, "latitude", "attempts", "http_status", "ingested_at"
        ) == [
            (1.0, 1, 200, at(1)),
            (3.0, 3, 200, at(1)),
            (4.0, 3, 503, at(1)),
        ]
    assert call_log_path.read_text().splitlines() == ["test: 30"] * 7
    sent_params = json.loads(listed(run.responses, "latitude", "body")[0][1])
    assert (
        sent_params == {"latitude": 1.0, "longitude": 0.0} | Horizon(7, 16).parameters()
    )

    assert not fetch_and_land(
        warehouse.responses, requests_df, replace(fake_service, retries=3)
    ).failed
    assert len(row_multiset(warehouse.responses.read(), "response_id")) == 6


def test_task_size_and_rate_limit_are_independent(spark):
    def timed_transport(request):
        """Simulate a service that returns the caller's partition ID and the request timestamp."""
        return Response(200, json.dumps([TaskContext.get().partitionId(), time.time()]))

    requests_df = build_requests(
        spark.range(60).selectExpr(
            "string(id) AS city", "1D AS latitude", "2D AS longitude"
        )
    )
    for rate_limit in (None, 40):
        fake_service = Service(
            "test:",
            timed_transport,
            requests_per_second=rate_limit,
            requests_per_task=5,
        )
        partition_ids, timestamps = zip(
            *(
                json.loads(row.body)
                for row in service.send_requests(requests_df, fake_service).collect()
            )
        )
        assert (
            max(partition_ids) == 11
            and max(map(partition_ids.count, partition_ids)) <= 12
        )
    assert (
        max(timestamps) - min(timestamps)
        >= (60 - spark.sparkContext.defaultParallelism) / 40
    )


def test_http_transport_sends_query_params_and_returns_error_responses(monkeypatch):
    def fake_urlopen(url, timeout):
        content = io.BytesIO(f"{url} {timeout}".encode())
        if "limited" in url:
            raise HTTPError(url, 429, "Too many requests", {}, content)
        return addinfourl(content, {}, url, 200)

    monkeypatch.setattr(service, "urlopen", fake_urlopen)
    request = Request("https://weather.invalid/daily", {"daily": "a,b"}, 30, 1, {})
    assert service.http_get(request) == Response(
        200, "https://weather.invalid/daily?daily=a%2Cb 30"
    )
    throttled_request = replace(request, url="https://weather.invalid/?limited")
    assert service.http_get(throttled_request) == Response(
        429, "https://weather.invalid/?limited&daily=a%2Cb 30"
    )


def test_merge_rewrites_only_affected_partitions(warehouse):
    raw_table = warehouse.raw
    initial_version = raw_table.replace(
        make_df([raw_row(-700), raw_row(-500), raw_row(1), raw_row(100)])
    )
    merged_version = merge_days(raw_table, make_df([raw_row(100, 5.0), raw_row(200)]))
    assert {
        partition
        for partition, _ in initial_version.folders.items()
        & merged_version.folders.items()
    } == {20240, 20261}
    recent_df = raw_table.read(raw_table.current().parts - {20240})
    assert listed(recent_df, "weather_date", "temperature_mean") == [
        (nth_day(1), 10.0),
        (nth_day(100), 5.0),
        (nth_day(200), 10.0),
    ]
    assert row_multiset(initial_version.read(), "temperature_mean") == {(10.0,): 4}


def test_failed_write_leaves_table_unchanged(warehouse):
    raw_table = warehouse.raw
    raw_table.replace(make_df([raw_row(1)]))
    with pytest.raises(PySparkException, match="city must not be null"):
        raw_table.replace(make_df([raw_row(2), raw_row(3, city=None)]))
    with pytest.raises(ValueError, match="outside the parts"):
        raw_table.replace(make_df([raw_row(200)]), parts=[20261])
    assert listed(raw_table.read(), "weather_date") == [(nth_day(1),)]


def test_log_is_plain_parquet_with_atomic_idempotent_appends(spark, warehouse):
    log_table = warehouse.log("numbers", "id BIGINT")
    with pytest.raises(PySparkException, match="stop"):
        log_table.append(
            spark.range(9).selectExpr("IF(id < 8, id, raise_error('stop')) AS id"), "a"
        )
    for row_count, key in ((2, "a"), (5, "a"), (1, "b")):
        log_table.append(spark.range(row_count), key)
    assert (
        listed(log_table.read())
        == listed(spark.read.parquet(log_table.path), "id")
        == [(0,), (0,), (1,)]
    )


def test_batches_are_staged_in_timestamp_order_with_microsecond_precision(warehouse):
    timestamps = [datetime(2026, 9, 27, 2, 30, 0, micros) for micros in (120_000, 0, 7)]
    loads_df = make_df(
        [raw_row(1, arrived_at=timestamp) for timestamp in timestamps], schemas.LOADS
    )
    assert list(warehouse.raw.stage_each(loads_df, "arrived_at")) == sorted(timestamps)


def test_materialize_writes_to_session_shared_directory(spark):
    shared_dir_uri = Path(
        spark.conf.get("spark.checkpoint.dir", tempfile.gettempdir())
    ).as_uri()
    assert all(
        path.startswith(shared_dir_uri)
        for path in materialize(spark.range(3), "numbers").inputFiles()
    )


def test_create_scratch_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(type(spark.conf), "get", lambda conf, key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_dir(spark, "numbers")
