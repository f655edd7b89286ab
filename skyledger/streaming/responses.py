"""Streaming jobs over landed API responses, which may be duplicated or arrive out of order."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, struct

from skyledger.catalog import query
from skyledger.jobs.ingest import quarantine
from skyledger.jobs.load import create_raw_table, merge_days
from skyledger.jobs.warehouse import Warehouse
from skyledger.operators.top_rows import max_row_per_key
from skyledger.plans.responses import decode_unique_responses
from skyledger.schemas import DAY_KEY
from skyledger.sources.inputs import stream_input
from skyledger.sources.payloads import decode, flatten, is_loadable
from skyledger.sources.table import Table, get_partition_ids
from skyledger.streaming.runner import run_stream

RUN_HEALTH = """
    ingested_at TIMESTAMP_NTZ, responses BIGINT, http_errors BIGINT, bad_payloads BIGINT,
    failure_share DOUBLE, alert BOOLEAN"""

_LATEST_RESPONSES = "city STRING, weather_date DATE, ingested_at TIMESTAMP_NTZ, response_id BIGINT, day_index INT"
_RECENCY_ORDER = ["ingested_at", "response_id", "day_index"]


def ingest_responses(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> Table:
    """Upsert the latest record for each city and day into the raw table.

    Invalid responses are quarantined without failing the batch. The stream tracks each day's latest response in its own
    state table, so other jobs may rewrite the raw table between micro-batches.
    """
    raw = warehouse.raw
    state_table = warehouse.derived("last_answers", _LATEST_RESPONSES, "weather_date")
    create_raw_table(raw)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        decoded = decode_unique_responses(batch_df).persist()
        updates_df = max_row_per_key(
            flatten(decoded), DAY_KEY, _RECENCY_ORDER
        ).persist()
        try:
            partition_ids = get_partition_ids(updates_df, "weather_date")
            state_df = state_table.read(partition_ids)
            merge_days(
                raw,
                _filter_newer_records(
                    updates_df,
                    state_df.unionByName(
                        raw.read(partition_ids), allowMissingColumns=True
                    ),
                ),
            )
            state_table.replace(
                max_row_per_key(
                    state_df.union(updates_df.select(*state_df.columns)),
                    DAY_KEY,
                    _RECENCY_ORDER,
                ),
                partition_ids,
            )
            quarantine(warehouse.quarantine, decoded)
        finally:
            updates_df.unpersist()
            decoded.unpersist()

    run_stream(responses, process_batch, warehouse.checkpoint("ingest"), every)
    return raw


def _filter_newer_records(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
    recency = struct(*_RECENCY_ORDER)
    latest_existing = existing_df.groupBy(*DAY_KEY).agg(F.max(recency).alias("to_beat"))
    return updates_df.join(latest_existing, DAY_KEY, "left").filter(
        isnull("to_beat") | (recency > col("to_beat"))
    )


def watch_fetch_runs(
    warehouse: Warehouse, responses: DataFrame, every: str | None = None
) -> Table:
    """Maintain a table of failure metrics per fetch run, setting ``alert`` for runs that the batch job would reject.

    Response IDs are deduplicated in Spark's state store. Duplicates can arrive at any time, so the state never expires.
    """
    health_table = warehouse.derived("run_health", RUN_HEALTH)
    statuses = decode(responses).select("response_id", "ingested_at", "status")
    failures = count_if(~is_loadable())
    http_errors = count_if(col("status") == "http_error")
    run_metrics = (
        statuses.dropDuplicates(["response_id"])
        .groupBy("ingested_at")
        .agg(
            count("*").alias("responses"),
            http_errors.alias("http_errors"),
            (failures - http_errors).alias("bad_payloads"),
            (failures / count("*")).alias("failure_share"),
            (failures > 0).alias("alert"),
        )
    )
    checkpoint = warehouse.checkpoint("run_health")
    run_stream(
        run_metrics,
        lambda all_runs, _: health_table.replace(all_runs),
        checkpoint,
        every,
        output_mode="complete",
    )
    return health_table


@query
def stream_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after streaming the landed responses into an empty warehouse."""
    return ingest_responses(
        Warehouse.temporary(spark), stream_input(spark, data_dir, "api_responses")
    ).read()


@query
def stream_fetch_failure_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for each fetch run, updated as its responses arrive."""
    return watch_fetch_runs(
        Warehouse.temporary(spark), stream_input(spark, data_dir, "api_responses")
    ).read()
