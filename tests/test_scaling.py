"""Tests for how much data each job shuffles, sorts or parses. All test data is synthetic."""

import re
from importlib import import_module
from math import inf, nan

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, count, shiftright, spark_partition_id

from skyledger import schemas
from skyledger.jobs.dashboard import query_selections
from skyledger.jobs.fetch import fetch_and_load
from skyledger.jobs.ingest import ingest_runs
from skyledger.jobs.ledger import ledger
from skyledger.jobs.load import commit_valid_loads, create_raw_table, merge_loads
from skyledger.operators.series import count_days
from skyledger.operators.sizing import (
    _SIZE_CONF_LIMITS,
    ROWS_PER_TASK,
    bounded_tasks,
    configured,
)
from skyledger.operators.upsert import SUBSET_KEY_JOIN_CONF, upsert
from skyledger.plans.audits import stuck_readings
from skyledger.plans.climate import climate_normals, departure_from_normal
from skyledger.plans.dashboard import anomaly_leaderboard
from skyledger.plans.metrics import build_metrics, update_metrics
from skyledger.plans.staging import READINGS_CODEC, clean, clean_series
from skyledger.plans.summary import build_summary, build_summary_from_files
from skyledger.sources.inputs import stream_input
from skyledger.sources.service import Response, Service
from skyledger.streaming.marts import anomaly_watch
from skyledger.streaming.runner import run_stream
from tests.compare import row_multiset, listed
from tests.rows import (
    at,
    body,
    make_df,
    load,
    nth_day,
    raw_row,
    response_row,
    write_inputs,
)
from tests.stops import Stopped
from tests.test_jobs import make_loads_df


@pytest.fixture
def calls_of(monkeypatch):
    """Provide a helper that spies on a function used by a module and records each call's positional arguments."""

    def install_spy(module: str, name: str) -> list[tuple]:
        calls = []
        original_func = getattr(import_module(f"skyledger.{module}"), name)

        def record_call(*args, **kwargs):
            calls.append(args)
            return original_func(*args, **kwargs)

        monkeypatch.setattr(f"skyledger.{module}.{name}", record_call)
        return calls

    return install_spy


@pytest.fixture
def setting_at_writes(spark, monkeypatch):
    """Provide a helper that records the value of a Spark config key at each Parquet write."""

    def install_spy(key: str) -> list[str]:
        conf_values = []
        original_write = DataFrameWriter.parquet

        def record_conf_and_write(writer, path):
            conf_values.append(spark.conf.get(key))
            original_write(writer, path)

        monkeypatch.setattr(DataFrameWriter, "parquet", record_conf_and_write)
        return conf_values

    return install_spy


@pytest.fixture
def one_row_per_task(monkeypatch):
    """Target one row per task so that small test tables are partitioned like large ones."""
    monkeypatch.setattr("skyledger.operators.sizing.ROWS_PER_TASK", 1)


@pytest.fixture
def plan_of(capsys, without_broadcasts):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def dates(df) -> list:
    return [day for (day,) in listed(df, "weather_date")]


def write_twenty_daily_rows(data_dir) -> str:
    return write_inputs(
        data_dir,
        weather_daily=[
            raw_row(day, city=city) for day in range(1, 6) for city in "ABCD"
        ],
    )


def inspect_first_shuffle(plan: str) -> tuple[int, bool]:
    """Return the first shuffle's partition count and whether a sort precedes it."""
    map_side = plan.split("Exchange")[-1]
    return int(re.search(r", (\d+)\)", map_side)[1]), "Sort" in map_side


def test_count_days_distinguishes_duplicate_dates_from_adjacent_dates(spark):
    rows = [raw_row(day) for day in (*range(130), *range(-20520, -20390))] + [
        raw_row(1, weather_date=None)
    ]
    rows += 2 * [
        raw_row(5, city="B"),
        raw_row(5, city=None),
        raw_row(1, city="C", weather_date=None),
    ]
    duplicates_df = count_days(make_df(rows), ["city"], "weather_date").filter(
        "repeated"
    )
    assert row_multiset(duplicates_df, "city", "row_count") == {
        ("B", 2): 1,
        (None, 2): 1,
        ("C", 2): 1,
    }


def test_cleaning_and_summary_handle_skewed_null_city(spark):
    raw_df = make_df(
        [raw_row(1, mean, city=None) for mean in range(9)]
        + [raw_row(1), raw_row(1, 11.0), raw_row(2, None)]
    )
    assert row_multiset(clean_series(raw_df)) == row_multiset(clean(raw_df))
    metrics_df = build_metrics(clean(raw_df))
    assert row_multiset(build_summary_from_files(metrics_df)) == row_multiset(
        build_summary(metrics_df)
    )


def test_bounded_tasks_restores_session_conf_after_failure(spark):
    original_conf = spark.conf.getAll
    with pytest.raises(Stopped), bounded_tasks(spark, 100 * ROWS_PER_TASK):
        with bounded_tasks(spark, ROWS_PER_TASK):
            assert spark.conf.get("spark.sql.shuffle.partitions") == "100"
        raise Stopped
    assert spark.conf.getAll == original_conf


def test_unselected_days_are_filtered_out_before_join(warehouse, calls_of):
    rows = [raw_row(day, city=city) for day in range(1, 6) for city in "ABC"]
    metrics = warehouse.metrics.replace(build_metrics(clean(make_df(rows))))
    selections = [
        {"filter_id": 1, "cities": ["A"], "start_date": nth_day(4)},
        {
            "filter_id": 2,
            "cities": ["A"],
            "start_date": nth_day(4),
            "end_date": nth_day(4),
        },
        {"filter_id": 3, "cities": ["B"], "end_date": nth_day(1)},
    ]
    join_calls = calls_of("jobs.dashboard", "select_days")
    result_df = query_selections(
        metrics, make_df(selections, schemas.DASHBOARD_FILTERS)
    )
    assert listed(join_calls[0][0], "city", "weather_date") == [
        ("A", nth_day(4)),
        ("A", nth_day(5)),
        ("B", nth_day(1)),
    ]
    assert listed(result_df, "filter_id", "weather_date") == [
        (1, nth_day(4)),
        (1, nth_day(5)),
        (2, nth_day(4)),
        (3, nth_day(1)),
    ]


def test_ingest_scales_shuffle_partitions_with_day_count(
    warehouse, one_row_per_task, setting_at_writes
):
    partition_counts = setting_at_writes("spark.sql.shuffle.partitions")
    assert ingest_runs(
        warehouse,
        make_df(
            [response_row(1, body([nth_day(day) for day in range(1, 21)]))],
            schemas.RESPONSES,
        ),
    )
    assert "20" in partition_counts


def test_stream_reads_files_in_small_splits(spark, tmp_path):
    data_dir = write_inputs(tmp_path, weather_loads=load(1, raw_row(1)))
    split_sizes = []

    def record_split_size(batch_df, _):
        split_sizes.append(
            batch_df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes")
        )

    run_stream(
        stream_input(spark, data_dir, "weather_loads"),
        record_split_size,
        str(tmp_path / "checkpoint"),
    )
    assert split_sizes == [str(8 << 20)]


def test_unchanged_metrics_rows_are_not_shuffled(spark, plan_of):
    rows = [raw_row(1), raw_row(2)]
    existing_df = make_df(rows, schemas.METRICS)
    unchanged_df = update_metrics(
        existing_df.limit(0), existing_df, make_df(rows), make_df(rows[1:])
    ).kept
    assert "- Exchange" not in plan_of(unchanged_df) and dates(unchanged_df) == [
        nth_day(1)
    ]


def test_anomaly_watch_uses_concurrent_partition_writers(warehouse, setting_at_writes):
    writer_limits = setting_at_writes("spark.sql.maxConcurrentOutputFileWriters")
    published = anomaly_watch(warehouse).replace(
        make_df([raw_row(100), raw_row(1), raw_row(101)], schemas.METRICS)
    )
    assert writer_limits == ["32"] and dates(published.read([20262])) == [
        nth_day(100),
        nth_day(101),
    ]


def test_stuck_readings_scales_partitions_before_sorting(
    spark, tmp_path, one_row_per_task, plan_of
):
    assert inspect_first_shuffle(
        plan_of(stuck_readings(spark, write_twenty_daily_rows(tmp_path)))
    ) == (20, False)


def test_leaderboard_scales_partitions_before_sorting(
    spark, tmp_path, one_row_per_task, plan_of
):
    assert inspect_first_shuffle(
        plan_of(anomaly_leaderboard(spark, write_twenty_daily_rows(tmp_path)))
    ) == (20, False)


def test_fetch_attempt_parses_responses_once(warehouse, calls_of):
    fetch_decode_calls = calls_of("jobs.fetch", "decode")
    ingest_decode_calls = calls_of("plans.responses", "decode")
    # The fake service deliberately returns an unparseable response.
    fake_service = Service("test:", lambda _: Response(200, "<html>"), retries=0)
    locations_df = make_df(
        [{"city": city, "latitude": 1.0, "longitude": 2.0} for city in "AB"],
        schemas.LOCATIONS,
    )
    assert not fetch_and_load(warehouse, locations_df, fake_service)
    assert listed(warehouse.fetch_attempts.read(), "status", "failed_requests") == [
        ("failed", 2)
    ]
    assert len(fetch_decode_calls + ingest_decode_calls) == 1


def test_climate_normals_scales_partitions_before_sorting(
    spark, tmp_path, one_row_per_task, plan_of
):
    assert inspect_first_shuffle(
        plan_of(climate_normals(spark, write_twenty_daily_rows(tmp_path)))
    ) == (20, False)


def test_normals_join_reuses_partitioning_from_cleaning(
    spark, tmp_path, one_row_per_task, plan_of
):
    plan = plan_of(departure_from_normal(spark, write_twenty_daily_rows(tmp_path)))
    assert (
        re.findall(r"Exchange \w+\((.*?)\)", re.sub(r"#\d+", "", plan))
        == ["city, 20"] * 2
    )


def test_load_validation_aggregates_by_date_block(warehouse, calls_of):
    rows = [raw_row(day) for day in range(1, 21)]
    count_days_calls = calls_of("jobs.load", "count_days")
    loads_df = make_loads_df(
        load(21, *rows),
        load(22, *rows, rows[0]),
        load(23, raw_row(1, weather_date=None)),
    )
    assert not commit_valid_loads(warehouse.raw, loads_df)
    load_statuses = listed(ledger(warehouse.raw.current()), "status", "batch_rows")
    assert load_statuses == [("committed", 20), ("null_key", 1), ("repeated_key", 21)]
    assert count_days(*count_days_calls[0]).count() == 3


def test_readings_codec_round_trip_is_lossless(spark):
    edge_cases = [None, nan, inf, -inf, -0.0, 0.1 + 0.2, 0.25, 5e-324, 1.7e308, -1e19]
    values = edge_cases + [tenths / 10 for tenths in range(-520, 1040)]
    rows = [
        raw_row(
            day,
            **{
                name: values[day - offset]
                for offset, name in enumerate(READINGS_CODEC.lowest)
            },
        )
        for day in range(len(values))
    ]
    packed_df = READINGS_CODEC.pack(make_df(rows)).repartition(2)
    assert sorted(map(repr, READINGS_CODEC.unpack(packed_df).collect())) == sorted(
        map(repr, make_df(rows).collect())
    )
    assert set(packed_df.agg(*map(count, READINGS_CODEC.lowest)).first()) == {
        len(values) - 1024
    }


def test_merge_colocates_adjacent_days_for_each_city(warehouse, without_coalescing):
    create_raw_table(warehouse.raw, make_df([raw_row(day) for day in range(1, 16)]))
    assert commit_valid_loads(
        warehouse.raw,
        make_loads_df(load(21, *(raw_row(day, 30.5) for day in range(1, 21)))),
    )
    merged_df = warehouse.raw.read()
    assert (
        row_multiset(merged_df, "temperature_mean") == {(30.5,): 20}
        and len(merged_df.inputFiles()) == 1
    )


def test_grouped_upsert_distributes_hot_key(spark, monkeypatch, without_coalescing):
    monkeypatch.setattr("skyledger.operators.upsert.HOT_COPIES", 50)
    target_df = spark.range(3000).selectExpr(
        "int(IF(id < 2700, -1, id)) AS day", "int(id + 10) AS mean"
    )
    updates_df = make_df(
        [{"day": day, "mean": 7} for day in (-1, 2700, 5000)], "day INT, mean INT"
    )
    with configured(spark, SUBSET_KEY_JOIN_CONF):
        merged_df = upsert(target_df, updates_df, ["day"], group=shiftright("day", 5))
        assert row_multiset(merged_df) == {
            (-1, 7): 2700,
            (2700, 7): 1,
            (5000, 7): 1,
        } | {(n, n + 10): 1 for n in range(2701, 3000)}
        assert (
            max(
                row_multiset(
                    merged_df.withColumn("task", spark_partition_id()), "task"
                ).values()
            )
            < 1500
        )


def test_clean_series_shuffles_readings_as_doubles_only_when_they_cannot_be_packed(
    spark, monkeypatch
):
    raw_df = make_df([raw_row(1, 12.3, 4.5), raw_row(2, 12.34), raw_row(3, None)])
    shuffled_dfs = []
    original_repartition = type(raw_df).repartition
    monkeypatch.setattr(
        type(raw_df),
        "repartition",
        lambda df, *args: shuffled_dfs.append(df) or original_repartition(df, *args),
    )
    assert listed(clean_series(raw_df), "temperature_mean", "precipitation_mm") == [
        (12.3, 4.5),
        (12.34, 0.0),
    ]
    assert row_multiset(shuffled_dfs[0], "temperature_mean", "precipitation_sum") == {
        (None, None): 1,
        (12.34, None): 1,
    }


def test_update_metrics_does_not_shuffle_clean_days_or_days_before_lookback(
    spark, calls_of, plan_of
):
    days_by_city = {
        "A": range(1, 91),
        "Gaps": [*range(1, 41), 80, 90],
        "Unchanged": range(1, 91),
    }
    raw_df = make_df(
        [
            raw_row(day, day % 7, city=city)
            for city in days_by_city
            for day in days_by_city[city]
        ]
    )
    existing_df = make_df(
        [row.asDict() for row in build_metrics(clean(raw_df)).collect()],
        schemas.METRICS,
    )
    last_day_df = raw_df.filter(col("weather_date") == nth_day(90))
    build_calls = calls_of("plans.metrics", "build_metrics")
    revision = update_metrics(
        existing_df.limit(0),
        existing_df,
        last_day_df,
        last_day_df.filter("city <> 'Unchanged'"),
    )
    assert "Exchange" not in plan_of(revision.revised).split("Union")[0]
    assert row_multiset(build_calls[0][1], "city") == {("A",): 33, ("Gaps",): 31}
    assert row_multiset(revision.rows) == row_multiset(existing_df)


def test_merge_loads_deduplicates_by_city_without_map_side_sort(
    warehouse, calls_of, plan_of, without_coalescing
):
    loads_df = make_loads_df(
        *(
            load(arrival, *(raw_row(day, arrival) for day in range(1, 21)))
            for arrival in (21, 22)
        )
    )
    merge_calls = calls_of("jobs.load", "merge_days")
    merged_df = merge_loads(warehouse.raw, loads_df).read()
    assert inspect_first_shuffle(plan_of(merge_calls[0][1])) == (2, False)
    assert (
        row_multiset(merged_df, "temperature_mean") == {(22.0,): 20}
        and len(merged_df.inputFiles()) == 1
    )


def test_leaderboard_reads_small_splits_regardless_of_session_conf(
    spark, tmp_path, monkeypatch, calls_of
):
    monkeypatch.setitem(_SIZE_CONF_LIMITS, "spark.sql.files.maxPartitionBytes", 500)
    data_dir = write_twenty_daily_rows(tmp_path)
    original_conf = spark.conf.getAll
    clean_calls = calls_of("plans.staging", "clean_series")
    assert anomaly_leaderboard(spark, data_dir).sparkSession is spark
    raw_df = clean_calls[0][0]
    file_size = (tmp_path / "weather_daily.parquet").stat().st_size
    assert (
        raw_df.rdd.getNumPartitions() >= file_size // 500 > 1 and raw_df.count() == 20
    )
    assert spark.conf.getAll == original_conf
