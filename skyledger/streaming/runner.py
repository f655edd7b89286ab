"""Helpers for running streaming queries with ``foreachBatch``."""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_set

from skyledger.functions.dates import part_of
from skyledger.operators.sizing import bounded_tasks
from skyledger.sources.files import HadoopDirectory


def run_stream(
    source: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> None:
    """Process all available data and return, or run indefinitely given a trigger interval such as ``"5 minutes"``."""
    writer = source.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    # A streaming query captures the session configuration when it starts.
    with bounded_tasks(source.sparkSession):
        query = writer.foreachBatch(process_batch).trigger(**trigger).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


@dataclass(frozen=True)
class LoadBatch:
    """A micro-batch of one or more complete loads, with the partitions they affect."""

    rows: DataFrame
    batch_id: int
    parts: list[int]
    first: datetime
    last: datetime


def run_load_stream(
    loads: DataFrame,
    process_loads: Callable[[LoadBatch], None],
    checkpoint: str,
    every: str | None = None,
) -> None:
    """Run a stream of loads, calling ``process_loads`` on each non-empty micro-batch.

    A load that spans micro-batches or arrives out of order would produce incorrect results, so it fails the stream. The
    latest arrival time of each micro-batch is stored with the checkpoint, where writes from other jobs cannot mask it.
    """
    arrival_log = HadoopDirectory(loads.sparkSession, f"{checkpoint}/arrivals")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_stats = batch_df.agg(
            collect_set(part_of("weather_date")),
            F.min("arrived_at"),
            F.max("arrived_at"),
        )
        batch = LoadBatch(batch_df, batch_id, *batch_stats.first())
        high_water_mark = (
            datetime.fromisoformat(arrival_log.read_text(str(batch_id - 1)))
            if batch_id
            else datetime.min
        )
        if batch.parts:
            if batch.first <= high_water_mark:
                raise ValueError(f"The load of {batch.first} is split or out of order")
            process_loads(batch)
        if not arrival_log.holds(str(batch_id)):
            arrival_log.create_text(
                str(batch_id), (batch.last or high_water_mark).isoformat()
            )

    run_stream(loads, process_batch, checkpoint, every)
