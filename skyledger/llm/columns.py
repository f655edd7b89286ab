"""Document id and text column helpers shared by all operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, make_valid_utf8


def doc_id() -> Column:
    return col("doc_id").cast("long").alias("doc_id")


def sanitize_text(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def select_texts(documents: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so other columns are pruned and cannot collide with intermediate columns."""
    return documents.select(doc_id(), sanitize_text().alias("text"))


def select_text_bytes(documents: DataFrame) -> DataFrame:
    """Like ``select_texts``, but return the text as raw bytes."""
    text_bytes = coalesce(col("text").cast("string"), lit("")).cast("binary")
    return documents.select(doc_id(), text_bytes.alias("text"))
