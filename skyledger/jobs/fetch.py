"""Daily fetch job: call the weather API for every location, land the responses, and load them into the raw table."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    monotonically_increasing_id,
    shiftleft,
    spark_partition_id,
)

from skyledger.functions.dates import (
    as_utc,
    epoch_micros,
    from_epoch_micros,
    utc_literal,
    utc_now,
)
from skyledger.jobs.ingest import ingest_runs
from skyledger.jobs.ledger import COMMITTED, count_rows
from skyledger.jobs.load import create_raw_table
from skyledger.jobs.warehouse import Warehouse
from skyledger.schemas import FETCH_ATTEMPTS
from skyledger.sources.payloads import decode, is_loadable
from skyledger.sources.service import Service, build_requests, send_requests
from skyledger.sources.table import AppendOnlyLog, Manifest, create_local_df

log = logging.getLogger(__name__)

RETRY, FAILED = "retry", "failed"

# A response ID packs the run number, task partition ID and row index into one integer.
_TASK_BITS, _ROW_BITS = 24, 20


@dataclass(frozen=True)
class FetchRun:
    """A completed fetch run. ``responses`` reads the landed files and never calls the API again."""

    started_at: datetime
    responses: DataFrame
    locations: int
    unfetched: int

    @property
    def failed(self) -> bool:
        return self.unfetched > 0


@dataclass(frozen=True)
class Clock:
    now: Callable[[], datetime] = utc_now
    sleep: Callable[[float], None] = time.sleep


def fetch_and_land(
    landing_log: AppendOnlyLog,
    requests: DataFrame,
    service: Service,
    started_at: datetime | None = None,
) -> FetchRun:
    """Send the requests and land each final response, including errors, under one run timestamp truncated to seconds.

    The run fails if any location cannot be fetched, and the landed error later makes the ingest job reject it too.
    A run that has already landed is not fetched again.
    """
    if service.requests_per_task > 2**_ROW_BITS // 2:
        raise ValueError(f"At most {2**_ROW_BITS // 2} requests per task are supported")
    started_at = as_utc(started_at or utc_now()).replace(microsecond=0)
    task_id = spark_partition_id().cast("long") + (
        (len(landing_log.keys()) + 1) << _TASK_BITS
    )
    generated_id = (
        shiftleft(task_id, _ROW_BITS) + monotonically_increasing_id() % 2**_ROW_BITS
    )
    audit_columns = {
        "response_id": coalesce("response_id", generated_id),
        "ingested_at": utc_literal(started_at),
    }
    landing_log.append(
        send_requests(requests, service).withColumns(audit_columns),
        epoch_micros(started_at),
    )

    responses = landing_log.read([epoch_micros(started_at)])
    result = FetchRun(
        started_at,
        responses,
        *responses.agg(count("*"), count_if(~col("fetched"))).first(),
    )
    if result.failed:
        log.error(
            "The fetch run of %s failed: %d of %d locations",
            started_at,
            result.unfetched,
            result.locations,
        )
    return result


def fetch_and_load(
    warehouse: Warehouse,
    locations: DataFrame,
    service: Service,
    request_builder: Callable[[DataFrame], DataFrame] = build_requests,
    clock: Clock = Clock(),
    on_commit: Callable[[Manifest], object] | None = None,
) -> bool:
    """Run today's fetch for ``locations`` and load it into the raw table. Return whether the load was committed.

    Each attempt fetches and validates all responses before writing to the raw table. If any response is invalid, the
    whole run is retried using the retry count and delay in ``service``. Attempts are logged to ``fetch_attempts`` so
    a restarted job can resume. A day that is already committed or has exhausted its retries is not fetched again.
    """
    create_raw_table(warehouse.raw)
    today = clock.now().date()
    attempt_log = warehouse.fetch_attempts
    prior_attempts = (
        attempt_log.read(
            key for key in attempt_log.keys() if key.startswith(str(today))
        )
        .orderBy("attempt")
        .collect()
    )
    if any(attempt.status == COMMITTED for attempt in prior_attempts):
        return True
    # A landed run with no attempt log entry was interrupted, so resume it from its existing responses.
    landed_runs = (from_epoch_micros(int(key)) for key in warehouse.responses.keys())
    interrupted_runs = sorted(
        run
        for run in landed_runs
        if run.date() == today
        and (not prior_attempts or run > prior_attempts[-1].started_at)
    )[-1:]

    for attempt in range(len(prior_attempts) + 1, service.retries + 2):
        if attempt > 1 and not interrupted_runs:
            clock.sleep(service.retry_delay_s)
        started_at = interrupted_runs.pop() if interrupted_runs else clock.now()
        run = fetch_and_land(
            warehouse.responses,
            request_builder(locations),
            replace(service, retries=0),
            started_at,
        )
        load_stats = _load_or_reject(warehouse, run, on_commit)
        status = (
            COMMITTED
            if not load_stats["failed_requests"]
            else RETRY if attempt <= service.retries else FAILED
        )
        entry = {
            "run_date": today,
            "attempt": attempt,
            "started_at": started_at,
            "status": status,
        } | load_stats
        attempt_log.append(
            create_local_df(warehouse.spark, [entry], FETCH_ATTEMPTS),
            f"{today}_{attempt}",
        )
        if status == COMMITTED:
            return True
    log.error("The load of %s has failed in all its attempts", today)
    return False


def _load_or_reject(
    warehouse: Warehouse, run: FetchRun, on_commit: Callable[[Manifest], object] | None
) -> dict:
    decoded_dfs = []
    ingest_runs(warehouse, run.responses, on_commit, decoded_dfs.append)
    # Ingestion skips a run that was recorded before a restart, so decode it here in that case.
    decoded = decoded_dfs[0] if decoded_dfs else decode(run.responses)
    run_keys = [
        key
        for key in warehouse.run_counts.keys()
        if key.startswith(f"{epoch_micros(run.started_at)}_")
    ]
    totals = warehouse.run_counts.read(run_keys).filter("grain = 'load'").first()
    return {
        "failed_requests": decoded.filter(~is_loadable()).count(),
        "merged_keys": totals.day_rows if totals else 0,
        "forecast_keys": totals.forecast_rows if totals else 0,
        "raw_rows": count_rows(warehouse.raw.current()),
    }
