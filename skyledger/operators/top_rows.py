"""Top-N row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key according to ``order_by``, with their 1-based rank in ``place``.

    Spark applies the limit in every map task before the shuffle, so even a heavily skewed key shuffles at most ``n``
    rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the greatest row per key, comparing the ``order_by`` columns left to right with nulls ranked lowest."""
    return top_n_per_key(
        df, keys, [desc_nulls_last(column) for column in order_by], 1
    ).drop("place")
