"""Data quality triage: the rows currently failing a check, and the loads that introduced and cleared each fault."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, min_by, struct, when

from skyledger.catalog import query
from skyledger.functions.dates import utc_literal, utc_now
from skyledger.jobs.cycle import cycle_through_loads
from skyledger.jobs.ledger import load_no
from skyledger.jobs.load import create_seeded_warehouse
from skyledger.jobs.refresh import refresh_marts
from skyledger.jobs.warehouse import Warehouse
from skyledger.plans.loads import read_loads
from skyledger.plans.quality import SUITE
from skyledger.plans.staging import clean
from skyledger.schemas import FAULT_VALUES, column_names

_FAULT_KEY = ["dataset", "check_name", "subject"]


def list_violations(warehouse: Warehouse, dataset: str, check_name: str) -> DataFrame:
    """Return the full rows or offending values that fail the given check on the published tables."""
    checks = {check.name: check for check in SUITE[dataset]}
    if check_name not in checks:
        raise ValueError(f"The checks of {dataset} are: {', '.join(checks)}")
    df = (
        clean(warehouse.raw.read())
        if dataset == "staging"
        else getattr(warehouse, dataset).read()
    )
    return checks[check_name].violations(df)


def refresh_faults(warehouse: Warehouse, at: datetime | None) -> bool:
    """Refresh and validate the marts, then merge violations into the ``faults`` table. Return True if all checks pass.

    A fault spans the consecutive published versions in which one subject fails one check. ``at`` is the arrival time of
    the load that produced this version, or None for the initial state before any load.
    """
    passed = refresh_marts(warehouse, at or utc_now())
    violations = warehouse.violations.current()
    faults = warehouse.faults.current()
    if load_no(faults) != load_no(violations):
        warehouse.faults.replace(
            track_faults(faults.read(), violations.read(), at),
            load_no=load_no(violations),
        )
    return passed


def track_faults(
    faults: DataFrame, violations: DataFrame, at: datetime | None
) -> DataFrame:
    """Update ``faults`` for a newly published version: extend or clear open faults, and open one per new violation."""
    load_time = utc_literal(at) if at else lit(None).cast("timestamp_ntz")
    open_faults = faults.filter("cleared_at IS NULL").withColumn(
        "fails_now", lit(False)
    )
    blocked_loads = lit(0 if at is None else 1)
    current_faults = violations.withColumns(
        {"opened_at": load_time, "blocked_loads": blocked_loads, "fails_now": lit(True)}
    )
    first_occurrence = min_by(
        struct("opened_at", *column_names(FAULT_VALUES)), "fails_now"
    ).alias("opening")
    cleared_at = when(~bool_or("fails_now"), load_time).alias("cleared_at")
    updated_faults = (
        open_faults.unionByName(current_faults, allowMissingColumns=True)
        .groupBy(*_FAULT_KEY)
        .agg(
            first_occurrence, cleared_at, F.sum("blocked_loads").alias("blocked_loads")
        )
    )
    return faults.filter("cleared_at IS NOT NULL").unionByName(
        updated_faults.select("*", "opening.*").drop("opening")
    )


@query
def check_report_by_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the results of the 15 full-table checks after each staged load, and whether they blocked history updates."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    cycle_through_loads(warehouse, read_loads(spark, data_dir), refresh_marts)
    history_blocked = (
        bool_or(~col("passed"))
        .over(Window.partitionBy("checked_at"))
        .alias("history_blocked")
    )
    arrived_at = col("checked_at").alias("arrived_at")
    return warehouse.check_report.read().select(
        arrived_at, "dataset", "check_name", "failures", "passed", history_blocked
    )


@query
def check_failure_triage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every fault detected across the staged loads, with when it opened and cleared and its initial values."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    refresh_faults(warehouse, None)
    cycle_through_loads(warehouse, read_loads(spark, data_dir), refresh_faults)
    return warehouse.faults.read()
