"""Partition sizing to limit the number of rows per task.

Daily readings take about 7 bytes per row in Parquet and 20 times that in memory. At Spark's default sizes, input splits
and shuffle partitions therefore hold more rows than a task can sort without spilling.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from math import ceil
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000
_MIN_ROWS_PER_TASK = 20_000

_SIZE_CONF_LIMITS = {
    "spark.sql.files.maxPartitionBytes": 8 << 20,
    "spark.sql.files.openCostInBytes": 128 << 10,
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": 32 << 20,
}

# A task with one open writer per output partition can skip sorting by partition. Beyond this many writers, Spark falls
# back to sorting the remaining rows.
_OPEN_FILES = 32


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Return a task count that averages at most ``ROWS_PER_TASK`` rows per task and uses as many cores as is useful."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(1, parallelism, ceil(rows / ROWS_PER_TASK))


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int = 0) -> Iterator[None]:
    """Temporarily tune scans, writes and shuffles for up to ``rows`` rows, keeping any finer-grained settings.

    The session's original configuration is restored on exit.
    """
    conf = spark.conf
    minimums = {
        "spark.sql.shuffle.partitions": ceil(rows / ROWS_PER_TASK),
        "spark.sql.maxConcurrentOutputFileWriters": _OPEN_FILES,
    }
    settings = {
        key: minimum
        for key, minimum in minimums.items()
        if int(conf.get(key)) < minimum
    }
    with configured(spark, settings | _get_size_overrides(spark)):
        yield


@contextmanager
def configured(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` to the session, restoring the previous values on exit."""
    conf = spark.conf
    previous_settings = {key: conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                conf.unset(key)
            else:
                conf.set(key, value)


def read_with_small_splits(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Read with ``read_fn`` using the split sizes of ``bounded_tasks``, regardless of when the result is evaluated.

    Spark splits files using the configuration of the session that opened them, so they are opened in a separate session
    and shared through a global temporary view.
    """
    read_session = spark.newSession()
    view_name = f"scan_{uuid4().hex}"
    for key, value in (
        spark.conf.getAll | _get_size_overrides(spark)
    ).items() - read_session.conf.getAll.items():
        read_session.conf.set(key, value)
    read_fn(read_session).createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _get_size_overrides(spark: SparkSession) -> dict[str, int]:
    return {
        key: limit
        for key, limit in _SIZE_CONF_LIMITS.items()
        if _exceeds_bytes(spark.conf.get(key, None), limit)
    }


def _exceeds_bytes(size: str | None, limit: int) -> bool:
    if size is None:
        return True
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", size.lower()).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit) > limit
