"""Gaps-and-islands detection for runs of consecutive dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import row_number, unix_date


def with_run_id(df: DataFrame, keys: Sequence[str], date_col: str) -> DataFrame:
    """Add a ``run`` column identifying each maximal run of consecutive dates with the same ``keys``.

    ``df`` must have at most one row per key and date. Within a run, the date and the row number increase together, so
    their difference is constant and serves as the run id.
    """
    return df.withColumn(
        "run",
        unix_date(date_col)
        - row_number().over(Window.partitionBy(*keys).orderBy(date_col)),
    )
