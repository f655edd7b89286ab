"""The command line. A command exits with 1 if input was refused or a check failed, so that a scheduler can react."""

import logging
from argparse import ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable, Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.catalog import named_queries
from skyledger.functions.dates import utc_now
from skyledger.jobs.cycle import cycle_through_loads, ingest_and_refresh
from skyledger.jobs.dashboard import read_metrics_slice
from skyledger.jobs.dictionary import read_dictionary
from skyledger.jobs.fetch import fetch_and_land, fetch_and_load
from skyledger.jobs.ingest import read_new_runs
from skyledger.jobs.ledger import last_commit_time
from skyledger.jobs.load import commit_valid_loads, compact_raw_table, create_raw_table
from skyledger.jobs.refresh import refresh
from skyledger.jobs.registry import count_rejected_entries, update_registry
from skyledger.jobs.serve import export_changes, export_metrics, run_sql
from skyledger.jobs.triage import list_violations, refresh_faults
from skyledger.jobs.warehouse import Warehouse
from skyledger.plans.quality import SUITE
from skyledger.session import create_cluster_session, create_local_session
from skyledger.sources.inputs import read_location_files, stream_files
from skyledger.sources.service import Horizon, Service, build_requests
from skyledger.sources.table import Table
from skyledger.streaming.dry_spells import watch_dry_spells
from skyledger.streaming.history import FORECAST_SCORES, REVISION_ALERTS, record_loads
from skyledger.streaming.marts import (
    follow_loads,
    refresh_anomaly_watch,
    refresh_weekly_totals,
)
from skyledger.streaming.responses import ingest_responses, watch_fetch_runs

log = logging.getLogger(__name__)

# Each stream with the schema of its source files and the further arguments of its job.
_STREAMS = {
    "responses": (ingest_responses, schemas.RESPONSES, ()),
    "run-health": (watch_fetch_runs, schemas.RESPONSES, ()),
    "marts": (
        follow_loads,
        schemas.LOADS,
        (refresh, refresh_anomaly_watch, refresh_weekly_totals),
    ),
    "history": (record_loads, schemas.LOADS, (REVISION_ALERTS, FORECAST_SCORES)),
    "dry-spells": (watch_dry_spells, schemas.RAW, ()),
}

# The settings of a service that are options too, each with its type and meaning.
_SERVICE_OPTIONS = {
    "timeout_s": (float, "seconds to wait for one answer"),
    "retries": (int, "further attempts after a failure"),
    "retry_delay_s": (float, "seconds between attempts"),
    "requests_per_second": (float, "for the whole cluster; 0 for no limit"),
    "requests_per_task": (int, "how many a lost task has to repeat"),
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    spark = spark or (
        create_local_session(args.local) if args.local else create_cluster_session()
    )
    succeeded = args.run(
        Warehouse(spark, args.warehouse) if "warehouse" in args else spark, args
    )
    return int(succeeded is False)


def _locations(warehouse: Warehouse, args: Namespace) -> bool:
    """Add or move cities from JSON files of city, latitude and longitude."""
    lists = read_location_files(warehouse.spark, args.source)
    update_registry(warehouse.locations, lists)
    if rejected := count_rejected_entries(lists):
        log.error("Left out: %s", rejected)
    return not rejected


def _fetch(warehouse: Warehouse, args: Namespace) -> bool:
    """Ask the weather service about every city and land its answers."""
    requests = build_requests(
        warehouse.locations.read(), Horizon(args.past_days, args.forecast_days)
    )
    return not fetch_and_land(
        warehouse.responses, requests, _build_service(args)
    ).failed


def _daily(warehouse: Warehouse, args: Namespace) -> bool:
    """Fetch and load today's weather, trying a failed run again as a whole, and refresh the derived tables."""
    build = partial(build_requests, horizon=Horizon(args.past_days, args.forecast_days))
    loaded = fetch_and_load(
        warehouse, warehouse.locations.read(), _build_service(args), build
    )
    return loaded and refresh(
        warehouse, last_commit_time(warehouse.raw.current()) or utc_now()
    )


def _ingest(warehouse: Warehouse, args: Namespace) -> bool:
    """Load the landed runs, each whole or not at all, and refresh the derived tables."""
    responses = (
        _read_source(warehouse, args, schemas.RESPONSES)
        if args.source
        else read_new_runs(warehouse)
    )
    return ingest_and_refresh(warehouse, responses)


def _create(warehouse: Warehouse, args: Namespace) -> None:
    """Create the raw table from existing rows, unless it exists."""
    create_raw_table(warehouse.raw, _read_source(warehouse, args, schemas.RAW))


def _load(warehouse: Warehouse, args: Namespace) -> bool:
    """Commit staged loads one by one, refusing those with null or repeated keys."""
    return commit_valid_loads(
        warehouse.raw, _read_source(warehouse, args, schemas.LOADS)
    )


def _cycle(warehouse: Warehouse, args: Namespace) -> bool:
    """Merge staged loads one by one, refreshing the derived tables after each."""
    return cycle_through_loads(warehouse, _read_source(warehouse, args, schemas.LOADS))


def _refresh(warehouse: Warehouse, args: Namespace) -> bool:
    """Bring metrics, summary, checks and history up to the raw table."""
    _require_raw_table(warehouse)
    return refresh(warehouse, args.at or utc_now(), args.full)


def _violations(warehouse: Warehouse, args: Namespace) -> None:
    """List the rows or values that fail one check on the published tables."""
    _require_raw_table(warehouse)
    _write_or_show(list_violations(warehouse, *args.check.split(".")), args)


def _faults(warehouse: Warehouse, args: Namespace) -> None:
    """Bring the record of faults up to the last load, and show when each came and went."""
    _require_raw_table(warehouse)
    refresh_faults(warehouse, last_commit_time(warehouse.raw.current()))
    _write_or_show(warehouse.faults.read(), args)


def _slice(warehouse: Warehouse, args: Namespace) -> None:
    """Serve the charted metrics of some cities from the published table."""
    _require_raw_table(warehouse)
    _write_or_show(
        read_metrics_slice(warehouse, args.cities, args.start, args.end).orderBy(
            *schemas.DAY_KEY
        ),
        args,
    )


def _dictionary(warehouse: Warehouse, args: Namespace) -> None:
    """Describe every column of the published datasets."""
    _require_raw_table(warehouse)
    _write_or_show(read_dictionary(warehouse).orderBy("dataset", "position"), args)


def _compact(warehouse: Warehouse, _: Namespace) -> None:
    """Rewrite the raw table with one row per city and date."""
    _require_raw_table(warehouse)
    compact_raw_table(warehouse.raw)


def _stream(warehouse: Warehouse, args: Namespace) -> None:
    """Follow the Parquet files that land in a folder."""
    job, schema, extras = _STREAMS[args.stream]
    job(
        warehouse,
        stream_files(warehouse.spark, args.source, schema, args.files_per_batch),
        *extras,
        every=args.every,
    )


def _extract(warehouse: Warehouse, args: Namespace) -> None:
    """Export the metrics table as ordered CSV files, or only what has changed in it, and print their folder."""
    _require_raw_table(warehouse)
    metrics = warehouse.metrics.current()
    extract = (
        export_changes(metrics, args.output)
        if args.changes
        else export_metrics(metrics.read(), args.output)
    )
    print(extract.current_folder())


def _sql(warehouse: Warehouse, args: Namespace) -> None:
    """Run SQL over raw, staging, metrics, summary, history, check_report, violations and load_ledger."""
    _require_raw_table(warehouse)
    _write_or_show(run_sql(warehouse, args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of input tables."""
    _write_or_show(named_queries()[args.name](spark, args.data), args)


def _folders(spark: SparkSession, args: Namespace) -> None:
    """List the folders that hold a table's rows now. No new reader needs any other under its data folder."""
    for folder in (
        Table(spark, args.table, schema="STRUCT<>").current().folders.values()
    ):
        print(f"{args.table}/{folder}")


def _build_service(args: Namespace) -> Service:
    return Service(args.url, **{name: getattr(args, name) for name in _SERVICE_OPTIONS})


def _require_raw_table(warehouse: Warehouse) -> None:
    """A table that was never written reads as empty, which would hide a mistyped path."""
    if warehouse.raw.current().number == 0:
        raise SystemExit(f"There is no raw table in {warehouse.root}")


def _web_address(text: str) -> str:
    if not text.startswith(("http://", "https://")):
        raise ArgumentTypeError("must start with http:// or https://")
    return text


def _read_source(warehouse: Warehouse, args: Namespace, schema: str) -> DataFrame:
    return warehouse.spark.read.schema(schema).parquet(args.source)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        "skyledger", description="Daily weather per city on Apache Spark."
    )
    parser.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *positionals: str) -> ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for name in positionals:
            added.add_argument(name)
        return added

    command(_locations, "warehouse", "source")
    for fetch in (command(_daily, "warehouse"), command(_fetch, "warehouse")):
        fetch.add_argument("url", type=_web_address)
        fetch.add_argument("--past-days", type=int, default=Horizon.past_days)
        fetch.add_argument("--forecast-days", type=int, default=Horizon.forecast_days)
        for name, (kind, meaning) in _SERVICE_OPTIONS.items():
            fetch.add_argument(
                f"--{name.replace('_', '-')}",
                type=kind,
                default=getattr(Service, name),
                help=meaning,
            )
    command(_ingest, "warehouse").add_argument(
        "--source", help="responses that were landed elsewhere"
    )
    for run in (_create, _load, _cycle):
        command(run, "warehouse", "source")
    rebuild = command(_refresh, "warehouse")
    rebuild.add_argument(
        "--full",
        action="store_true",
        help="rebuild everything, not only what has changed",
    )
    rebuild.add_argument(
        "--at", type=datetime.fromisoformat, help="the snapshot time; by default, now"
    )
    command(_compact, "warehouse")
    stream = command(_stream, "warehouse", "source")
    stream.add_argument("stream", choices=_STREAMS)
    stream.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    stream.add_argument(
        "--files-per-batch",
        type=int,
        help="for loads, only if each one is a single file",
    )
    extract = command(_extract, "warehouse", "output")
    extract.add_argument(
        "--changes",
        action="store_true",
        help="only the rows that differ from the last such extract",
    )
    violations = command(_violations, "warehouse")
    checks = [
        f"{dataset}.{check.name}"
        for dataset, its_checks in SUITE.items()
        for check in its_checks
    ]
    violations.add_argument(
        "check", choices=checks, metavar="check", help="one of: %(choices)s"
    )
    sliced = command(_slice, "warehouse")
    sliced.add_argument("cities", nargs="+")
    for bound in ("--start", "--end"):
        sliced.add_argument(bound, type=date.fromisoformat)
    reports = [
        violations,
        sliced,
        command(_faults, "warehouse"),
        command(_dictionary, "warehouse"),
    ]
    named = command(_query, "data")
    named.add_argument(
        "name", choices=named_queries(), metavar="name", help="one of: %(choices)s"
    )
    for answering in (*reports, named, command(_sql, "warehouse", "statement")):
        answering.add_argument(
            "--output",
            help="write all rows to this new Parquet folder instead of showing a few",
        )
    command(_folders, "table")
    return parser
