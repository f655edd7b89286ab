"""Helpers for running Python functions on size-bounded Arrow batches inside Spark tasks."""

import os
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
# Spark defaults to 64 MB, and the JVM and each Python worker hold several copies of a batch, all off-heap.
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = "2m"


def configure_workers(spark: SparkSession) -> None:
    """Add this package to the workers' PYTHONPATH, so an uninstalled checkout works, and cap the Arrow batch size.

    A batch size already set on the session is not overridden.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    configure_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame, func: Callable[[list], Iterable[tuple]], schema: str
) -> DataFrame:
    """Replace the ``text`` column, which must not contain nulls, with the columns in ``schema``.

    ``func`` receives about 1 MB of complete texts per call and returns one tuple per text.
    """
    passthrough_schema = df.drop("text").schema
    result_schema = StructType.fromDDL(schema)
    result_type = pa.struct(to_arrow_schema(result_schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            results = pa.array(list(func(batch["text"].to_pylist())), result_type)
            yield pa.record_batch(
                batch.drop_columns("text").columns + results.flatten(),
                passthrough_schema.names + result_schema.names,
            )

    return map_batches(
        df,
        process_partition,
        StructType(passthrough_schema.fields + result_schema.fields),
    )


def slice_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``SLICE_BYTES`` of ``text`` each. Individual texts are never split."""
    for batch in batches:
        cumulative_bytes = np.cumsum(pc.binary_length(batch["text"]).to_numpy())
        for start, end in pairwise(
            find_run_boundaries(cumulative_bytes // SLICE_BYTES)
        ):
            yield batch.slice(start, end - start)


def map_groups(
    df: DataFrame,
    partition_key: str,
    group_key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches of complete groups, sorted by the integer ``group_key``. Group size must be bounded.

    Rows are repartitioned by ``partition_key``, which must be constant within a group.
    Unlike ``applyInArrow``, this incurs call overhead per batch, not per group, which matters when most groups are tiny.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            last_group_start = find_run_boundaries(batch[group_key].to_numpy())[-2]
            pending = [batch.slice(last_group_start)]
            if last_group_start:
                yield func(batch.slice(0, last_group_start))
        yield from map(func, pending)

    return map_batches(
        df.repartition(partition_key).sortWithinPartitions(group_key),
        process_partition,
        schema,
    )


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the end index of the last run."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)
