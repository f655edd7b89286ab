"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output, and the input table directory. Every stage except the
last preserves the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from skyledger.llm.exact_dedup import drop_exact_duplicates, without_white_space
from skyledger.llm.near_dedup import drop_near_duplicates
from skyledger.llm.packing import pack_pieces
from skyledger.llm.pii import fit_detector, redact_personal_data
from skyledger.llm.pii_examples import generate_synthetic_examples
from skyledger.llm.queries import (
    SEQUENCE_LENGTH,
    TOXICITY_THRESHOLD,
    read_table,
    read_training_labels,
    build_training_pieces,
)
from skyledger.llm.toxicity import drop_toxic, fit_toxicity_model
from skyledger.sources.scratch import materialize


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by the clause grammar model fitted on the ``labels`` table."""
    return drop_toxic(
        docs,
        fit_toxicity_model(docs, read_training_labels(spark, sf_dir)),
        TOXICITY_THRESHOLD,
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents ignoring whitespace, keeping the longest (the first on ties). Null matches blank text."""
    return drop_exact_duplicates(docs, without_white_space, prefer=length)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per near-duplicate cluster (75% five-word shingle overlap), and any with no words."""
    return drop_near_duplicates(docs, threshold=0.75, shingle_width=5)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and recompute ``n_chars``. No documents are dropped, and null text stays null."""
    redacted = redact_personal_data(
        docs, fit_detector(generate_synthetic_examples(docs))
    )
    return redacted.withColumn("n_chars", length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ``ids`` and sequence position. Null text is treated as empty."""
    return pack_pieces(build_training_pieces(docs), SEQUENCE_LENGTH).select(
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
        "ids",
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("pii", redact),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet on shared storage."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
