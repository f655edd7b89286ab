"""Ingest landed responses into the raw table. A run consists of all responses with the same ``ingested_at``."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_set,
    sort_array,
    when,
    zeroifnull,
)

from skyledger.catalog import query
from skyledger.functions.dates import epoch_micros, matches_any_timestamp
from skyledger.jobs.ledger import (
    COMMITTED,
    OUTCOME_COLUMNS,
    Load,
    ledger,
    find_unrecorded_loads,
)
from skyledger.jobs.load import commit_load, create_raw_table, create_seeded_warehouse
from skyledger.jobs.warehouse import Warehouse
from skyledger.operators.sizing import bounded_tasks
from skyledger.operators.top_rows import max_row_per_key
from skyledger.plans.loads import count_load_rows
from skyledger.plans.responses import decode_unique_responses
from skyledger.schemas import DAY_KEY, QUARANTINE, column_names
from skyledger.sources.inputs import read_input
from skyledger.sources.payloads import decode, flatten, is_loadable
from skyledger.sources.scratch import materialize
from skyledger.sources.table import AppendOnlyLog, Manifest, Table


def read_new_runs(warehouse: Warehouse) -> DataFrame:
    """Read landed responses for runs that are not yet in the ledger. Files from other runs are not scanned."""
    recorded_runs = (
        ledger(warehouse.raw.current())
        .filter("clock = 'ingested_at'")
        .select("loaded_at")
        .collect()
    )
    return warehouse.responses.read(
        set(warehouse.responses.keys())
        - {str(epoch_micros(run)) for (run,) in recorded_runs}
    )


def ingest_runs(
    warehouse: Warehouse,
    responses: DataFrame,
    on_commit: Callable[[Manifest], object] | None = None,
    on_decoded: Callable[[DataFrame], object] | None = None,
) -> bool:
    """Load new runs and recorded runs with new responses, in order. Return True if none were rejected.

    A single invalid response rejects its whole run, and the ledger records the reason. For a committed run, the ledger
    records the merged row counts and ``run_counts`` records the days per city. The ledger entry is the durable signal
    for downstream jobs; ``on_commit`` is called immediately with the raw table's new manifest. ``on_decoded`` receives
    the decoded responses of these runs with their ``status``, so the caller does not have to parse them again.
    """
    raw = warehouse.raw
    response_keys = responses.select("ingested_at", "response_id").distinct()
    if not (
        checksums := find_unrecorded_loads(
            create_raw_table(raw), response_keys, "ingested_at", "response_id"
        )
    ):
        return True
    pending_responses = responses.filter(
        matches_any_timestamp("ingested_at", checksums)
    )
    with bounded_tasks(responses.sparkSession):
        decoded = materialize(
            decode_unique_responses(pending_responses).drop("body"), "responses"
        )
    if on_decoded:
        on_decoded(decoded)
    rejection_reasons = array_join(
        sort_array(collect_set(when(~is_loadable(), col("status")))), ","
    )
    day_count = zeroifnull(F.sum(when(is_loadable(), array_size("payload.dates"))))
    run_summaries = sorted(
        decoded.groupBy("ingested_at").agg(rejection_reasons, day_count).collect()
    )

    valid_runs = [run for run, errors, _ in run_summaries if not errors]
    valid_responses = decoded.filter(matches_any_timestamp("ingested_at", valid_runs))
    latest_records = max_row_per_key(
        flatten(valid_responses),
        [*DAY_KEY, "ingested_at"],
        ["response_id", "day_index"],
    )
    with bounded_tasks(
        responses.sparkSession,
        sum(row_count for _, errors, row_count in run_summaries if not errors),
    ):
        batches = raw.stage_each(latest_records, "ingested_at")
    for run, errors, row_count in run_summaries:
        if batch := batches.get(run):
            counts = count_load_rows(batch.read(), "ingested_at")
            warehouse.run_counts.append(counts, f"{epoch_micros(run)}_{checksums[run]}")
        manifest = commit_load(
            raw,
            Load(row_count, "ingested_at", run, checksums[run], errors or COMMITTED),
            batch,
        )
        if on_commit and not errors:
            on_commit(manifest)
    return len(valid_runs) == len(run_summaries)


def quarantine(quarantine_log: AppendOnlyLog, decoded: DataFrame) -> None:
    """Quarantine invalid responses with their body and rejection reason, skipping any already quarantined."""
    rejected = decoded.filter(~is_loadable()).join(
        quarantine_log.read(), "response_id", "left_anti"
    )
    if not rejected.isEmpty():
        quarantine_log.append(rejected, len(quarantine_log.keys()))


def validate_responses(
    quarantine_log: AppendOnlyLog, responses: DataFrame
) -> DataFrame:
    """Return each response's status and, if valid, its day count. Invalid responses are quarantined."""
    day_count = when(is_loadable(), array_size("payload.dates")).alias("day_count")
    validation_results = materialize(
        decode(responses).select(*column_names(QUARANTINE), day_count).distinct(),
        "verdicts",
    )
    quarantine(quarantine_log, validation_results)
    return validation_results.drop("http_status", "body")


def _ingested_input(spark: SparkSession, data_dir: str) -> Table:
    warehouse = create_seeded_warehouse(spark, data_dir)
    ingest_runs(warehouse, read_input(spark, data_dir, "api_responses"))
    return warehouse.raw


@query
def payload_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each landed response, including the reason for any rejection."""
    return validate_responses(
        Warehouse.temporary(spark).quarantine,
        read_input(spark, data_dir, "api_responses"),
    )


@query
def daily_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest each run of landed responses atomically and return the resulting raw table."""
    return _ingested_input(spark, data_dir).read()


@query
def ingest_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingest outcome of each fetch run: its rejection reason, or the number of days updated and inserted.

    ``batch_rows`` counts the days in the run's valid responses, including duplicates.
    """
    return ledger(_ingested_input(spark, data_dir).current()).select(
        col("loaded_at").alias("ingested_at"), *OUTCOME_COLUMNS
    )
