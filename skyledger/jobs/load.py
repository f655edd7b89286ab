"""Raw table writes: creation, upserts of staged loads, and compaction."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    isnull,
    shiftright,
    unix_date,
    when,
)

from skyledger.catalog import query
from skyledger.functions.dates import matches_any_timestamp, is_on_or_after
from skyledger.jobs.ledger import (
    COMMITTED,
    OUTCOME_COLUMNS,
    Load,
    StagedLoad,
    count_rows,
    ledger,
    load_no,
    record,
    find_unrecorded_loads,
)
from skyledger.jobs.warehouse import Warehouse
from skyledger.operators.checks import require
from skyledger.operators.series import count_days, partition_series
from skyledger.operators.sizing import bounded_tasks, configured
from skyledger.operators.upsert import SUBSET_KEY_JOIN_CONF, upsert
from skyledger.plans.loads import net_effect, read_loads
from skyledger.plans.quality import RAW_KEY_CHECKS
from skyledger.plans.staging import READINGS_CODEC, compact_raw, weather_id
from skyledger.schemas import DAY_KEY, RAW, column_names
from skyledger.sources.inputs import read_input
from skyledger.sources.table import Manifest, Table, DataFiles

log = logging.getLogger(__name__)


def create_raw_table(raw: Table, seed_df: DataFrame | None = None) -> Manifest:
    """Create the raw table if it does not exist, optionally populated from ``seed_df``."""
    if (existing := raw.current()).number:
        return existing
    return raw.publish({} if seed_df is None else raw.stage(seed_df).folders, load_no=0)


def merge_loads(raw: Table, loads: DataFrame) -> Manifest:
    """Merge any number of loads in a single commit, with the same result as merging them sequentially."""
    with bounded_tasks(loads.sparkSession, loads.count()):
        return merge_days(
            raw, partition_series(loads, *DAY_KEY, net_effect, READINGS_CODEC)
        )


def merge_days(raw: Table, updates: DataFrame) -> Manifest:
    """Stage and commit ``updates``, which must be unique by city and date."""
    return commit_load(raw, Load(), raw.stage(updates))


def commit_valid_loads(raw: Table, loads: DataFrame) -> bool:
    """Commit new or changed loads one at a time, rejecting any load with a null or duplicate key.

    Returns True if no load was rejected.
    """
    checksums = find_unrecorded_loads(
        create_raw_table(raw), loads, "arrived_at", *column_names(RAW)
    )
    status_expr = (
        when(bool_or(isnull("city") | isnull("block")), "null_key")
        .when(bool_or("repeated"), "repeated_key")
        .otherwise(COMMITTED)
    )
    blocks = count_days(
        loads.filter(matches_any_timestamp("arrived_at", checksums)),
        ["arrived_at", "city"],
        "weather_date",
    )
    load_statuses = sorted(
        blocks.groupBy("arrived_at").agg(status_expr, F.sum("row_count")).collect()
    )

    valid_arrivals = [
        arrived_at for arrived_at, status, _ in load_statuses if status == COMMITTED
    ]
    batches = raw.stage_each(
        loads.filter(matches_any_timestamp("arrived_at", valid_arrivals)), "arrived_at"
    )
    for arrived_at, status, row_count in load_statuses:
        commit_load(
            raw,
            Load(row_count, "arrived_at", arrived_at, checksums[arrived_at], status),
            batches.get(arrived_at),
        )
    return len(valid_arrivals) == len(load_statuses)


def commit_load(raw: Table, load: Load, batch: DataFiles | None) -> Manifest:
    """Upsert a staged batch, unique by city and date, and update the ledger. Rejected or empty loads have no batch."""
    manifest = raw.current()
    batch = batch or DataFiles(raw, {})
    updates = batch.read()
    row_count, first_day = updates.agg(
        count("*"), F.min(unix_date("weather_date"))
    ).first()
    if manifest.parts & batch.parts:
        observation = Observation()
        existing = manifest.read(batch.parts)
        in_range = is_on_or_after("weather_date", first_day)
        with bounded_tasks(raw.spark, count_rows(manifest) + row_count), configured(
            raw.spark, SUBSET_KEY_JOIN_CONF
        ):
            merged = raw.stage(
                existing.filter(~in_range).union(
                    _upsert_days(existing.filter(in_range), updates, observation)
                )
            )
        inserted = observation.get["inserted"]
    else:
        merged, inserted = batch, row_count
    updated = row_count - inserted
    published = record(
        manifest, load, StagedLoad(batch, first_day), merged, updated, inserted
    )
    if load.status == COMMITTED:
        log.info(
            "Committed load %d: %d days revised, %d added",
            load_no(published),
            updated,
            inserted,
        )
    else:
        log.warning("Refused the load of %s: %s", load.loaded_at, load.status)
    return published


def _upsert_days(
    existing: DataFrame, updates: DataFrame, observation: Observation
) -> DataFrame:
    # Co-locate up to 32 consecutive days so that a city's name and coordinates are not shuffled again for every row.
    partition_key = F.hash("city", shiftright(unix_date("weather_date"), 5))
    return READINGS_CODEC.unpack(
        upsert(
            READINGS_CODEC.pack(existing),
            READINGS_CODEC.pack(updates),
            DAY_KEY,
            observation,
            partition_key,
        )
    )


def compact_raw_table(raw: Table, seed_df: DataFrame | None = None) -> Manifest:
    """Rewrite the raw table deduplicated by city and date, or create a deduplicated table from ``seed_df``.

    Keys are validated on the staged files before they are published. Derived tables are not affected.
    """
    manifest = raw.current()
    if seed_df is not None and manifest.number:
        raise FileExistsError(f"There is a raw table in {raw.path} already")
    compacted = raw.stage(compact_raw(manifest.read() if seed_df is None else seed_df))
    require(
        "compacted raw table",
        compacted.read().select(*DAY_KEY, weather_id()),
        RAW_KEY_CHECKS,
    )
    return raw.publish(
        compacted.folders,
        **{"load_no": 0} | manifest.notes | {"raw_rows": compacted.read().count()},
    )


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a temporary warehouse with its raw table seeded from the ``weather_daily`` input table."""
    warehouse = Warehouse.temporary(spark)
    create_raw_table(warehouse.raw, read_input(spark, data_dir, "weather_daily"))
    return warehouse


@query
def raw_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after upserting all staged loads by city and date."""
    return merge_loads(
        create_seeded_warehouse(spark, data_dir).raw, read_loads(spark, data_dir)
    ).read()


@query
def atomic_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Atomically commit each valid staged load, reject invalid loads in full, and return the outcome of every load."""
    raw = create_seeded_warehouse(spark, data_dir).raw
    commit_valid_loads(raw, read_loads(spark, data_dir))
    return ledger(raw.current()).select(
        col("loaded_at").alias("arrived_at"), *OUTCOME_COLUMNS
    )


@query
def raw_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw table after compacting it to restore its primary key constraint."""
    return compact_raw_table(
        Warehouse.temporary(spark).raw, read_input(spark, data_dir, "weather_daily")
    ).read()
