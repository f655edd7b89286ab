"""Deterministic, bounded-size sampling for model training."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import shiftrightunsigned, xxhash64


def sample_by_hash(df: DataFrame, sample_size: int, total_rows: int) -> DataFrame:
    """Return the ``sample_size`` rows of ``total_rows`` with the lowest ``doc_id`` hash, regardless of partitioning.

    A plain top-k would make every task return ``sample_size`` rows. Filtering out high hashes first keeps the combined
    output of all tasks only slightly above the sample size.
    """
    normalized_hash = shiftrightunsigned(xxhash64("doc_id"), 11) / 2**53
    return (
        df.filter(normalized_hash * total_rows < 1.2 * sample_size + 100)
        .orderBy(normalized_hash, *df.columns)
        .limit(sample_size)
    )
