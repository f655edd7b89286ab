"""Filter out documents by id, without shuffling their texts where possible."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from skyledger.sources.scratch import materialize

MAX_BROADCAST_IDS = 1_000_000


def exclude_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is null or not in ``ids``.

    Counts the ids and broadcasts them if there are at most ``MAX_BROADCAST_IDS``; otherwise both sides are shuffled.
    """
    excluded_ids = materialize(ids.select(col("doc_id").alias("listed_id")), "ids")
    if excluded_ids.count() <= MAX_BROADCAST_IDS:
        excluded_ids = broadcast(excluded_ids)
    return documents.join(
        excluded_ids, documents["doc_id"] == excluded_ids["listed_id"], "left_anti"
    )
