"""The load ledger: a plain Parquet table with one row per committed or rejected load.

The ledger is rewritten on every load and referenced from the raw table's manifest, so data and ledger are committed
atomically. Restarted jobs and derived tables use it to determine which loads still need processing.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from skyledger.sources.table import Manifest, Table, DataFiles, create_local_df

COMMITTED = "committed"

OUTCOME_COLUMNS = ["status", "batch_rows", "updated_keys", "inserted_keys", "raw_rows"]
_LEDGER_SCHEMA = """
    load_no BIGINT, clock STRING, loaded_at TIMESTAMP_NTZ, checksum STRING, status STRING,
    batch_rows BIGINT, updated_keys BIGINT, inserted_keys BIGINT, raw_rows BIGINT, staged MAP<INT, STRING>,
    first_day INT"""


class Load(NamedTuple):
    """Load metadata. ``clock`` is the source column of ``loaded_at`` when the data comes from a single load or run.

    ``batch_rows`` is the input row count, including duplicates. ``checksum`` changes whenever the content does.
    """

    batch_rows: int | None = None
    clock: str | None = None
    loaded_at: datetime | None = None
    checksum: str | None = None
    status: str = COMMITTED


class StagedLoad(NamedTuple):
    """A load's staged data files and their earliest date in days since the Unix epoch, if known."""

    batch: DataFiles
    first_day: int | None


def ledger(manifest: Manifest) -> DataFrame:
    return DataFiles(
        _ledger_table(manifest.table),
        {0: manifest.notes["ledger"]} if "ledger" in manifest.notes else {},
    ).read()


def load_no(manifest: Manifest) -> int | None:
    """Return the number of the last load applied to the raw table or a derived table, or None if unknown."""
    return manifest.notes.get("load_no")


def count_rows(manifest: Manifest) -> int:
    return (
        manifest.notes["raw_rows"]
        if "raw_rows" in manifest.notes
        else manifest.read().count()
    )


def last_commit_time(manifest: Manifest) -> datetime | None:
    """Return the timestamp of the most recently committed load, which is not necessarily the maximum timestamp."""
    return (timestamp := manifest.notes.get("committed_at")) and datetime.fromisoformat(
        timestamp
    )


def find_unrecorded_loads(
    manifest: Manifest, loads: DataFrame, time_col: str, *checksum_cols: str
) -> dict[datetime, str]:
    """Return the checksum of each load in ``loads`` that is new or whose ``checksum_cols`` values have changed.

    A load delivered in several parts is therefore reprocessed as a late-arriving load each time more data arrives.
    """
    checksum = (
        F.sum(xxhash64(*checksum_cols).cast("decimal(38, 0)"))
        .cast("string")
        .alias("checksum")
    )
    incoming = loads.groupBy(col(time_col).alias("loaded_at")).agg(checksum)
    recorded = ledger(manifest).filter(col("clock") == time_col)
    return dict(
        sorted(
            incoming.join(recorded, ["loaded_at", "checksum"], "left_anti").collect()
        )
    )


def read_staged_since(manifest: Manifest, last_load_no: int) -> list[StagedLoad]:
    """Return the staged batches of the loads committed after ``last_load_no``."""
    entries = (
        ledger(manifest)
        .filter(col("load_no") > last_load_no)
        .select("staged", "first_day")
        .collect()
    )
    return [
        StagedLoad(DataFiles(manifest.table, entry.staged), entry.first_day)
        for entry in entries
        if entry.staged
    ]


def record(
    manifest: Manifest,
    load: Load,
    staged: StagedLoad,
    merged: DataFiles,
    updated: int,
    inserted: int,
) -> Manifest:
    """Atomically publish the ``merged`` partitions and a new ledger entry for the load."""
    state = {
        "load_no": (load_no(manifest) or 0) + 1,
        "raw_rows": count_rows(manifest) + inserted,
    }
    load = load._replace(batch_rows=load.batch_rows or updated + inserted)
    entry = (
        load._asdict() | state | {"updated_keys": updated, "inserted_keys": inserted}
    )
    entry |= {"staged": staged.batch.folders, "first_day": staged.first_day}
    table = _ledger_table(manifest.table)
    ledger_files = table.stage(
        ledger(manifest)
        .union(create_local_df(table.spark, [entry], table.schema))
        .coalesce(1)
    )
    if load.status == COMMITTED and load.loaded_at:
        state["committed_at"] = load.loaded_at
    return manifest.table.publish(
        manifest.folders | merged.folders,
        **manifest.notes | state | {"ledger": ledger_files.folders[0]},
    )


def _ledger_table(raw: Table) -> Table:
    return Table(raw.spark, f"{raw.path}/ledger", _LEDGER_SCHEMA)
