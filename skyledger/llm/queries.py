"""Queries that run each corpus operator with production settings on a full table in ``<data_dir>/<name>.parquet``.

Texts and token ids are reported as digests, so the results are small enough to store and compare between runs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from skyledger.llm.bpe import encode_documents
from skyledger.llm.exact_dedup import find_exact_duplicates, without_white_space
from skyledger.llm.language import identify_languages
from skyledger.llm.language_model import fit_language_model
from skyledger.llm.near_dedup import find_near_duplicates
from skyledger.llm.packing import split_into_pieces, pack_pieces
from skyledger.llm.pii import find_personal_data, fit_detector
from skyledger.llm.pii_examples import generate_synthetic_examples
from skyledger.llm.pii_rules import RULE_BASED_KINDS
from skyledger.llm.repeats import remove_repeats
from skyledger.llm.token_counts import count_tokens
from skyledger.llm.top_k import quantize, top_inner_products
from skyledger.llm.toxicity import fit_toxicity_model, score_toxicity
from skyledger.llm.vocabulary import resolve_tokenizer_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
TOKEN_LIMIT = 1024
SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0
TOXICITY_THRESHOLD = 0.3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each web page's language from its text, markup and URL. The text model is fitted on all documents."""
    model = fit_language_model(read_table(spark, data_dir, "documents"))
    return identify_languages(read_table(spark, data_dir, "pages"), model)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability, prediction at threshold 0.3, and whether its label was held out."""
    documents = read_table(spark, data_dir, "documents")
    scores = score_toxicity(
        documents, fit_toxicity_model(documents, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scores.select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted, "n_clauses"
    )


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for the 75% training split. The rest are held out for evaluation."""
    return read_table(spark, data_dir, "labels").filter(~_is_held_out())


def _is_held_out() -> Column:
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's rule-based PII spans, plus all its spans as kind:start:end."""
    documents = read_table(spark, data_dir, "documents")
    findings = find_personal_data(
        documents, fit_detector(generate_synthetic_examples(documents))
    )
    rule_spans = F.filter("spans", lambda span: span["certain"])

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter(rule_spans, lambda span: span["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column | str) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    digest = sha2(format_spans(rule_spans), 256).alias("base_sha256")
    return findings.select(
        "doc_id",
        *map(count_spans, RULE_BASED_KINDS),
        digest,
        format_spans("spans").alias("spans"),
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to its canonical copy, ignoring whitespace. Prefers the longest text, then the first."""
    return find_exact_duplicates(
        read_table(spark, data_dir, "documents"), without_white_space, prefer=length
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the first in its connected component, linking at 75% five-word shingle similarity."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), threshold=0.75, shingle_width=5
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's removed and kept bytes after dropping passages of 50+ bytes seen in earlier documents."""
    return remove_repeats(
        read_table(spark, data_dir, "documents"), min_length=50
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_table(spark, data_dir, "documents")
    return encode_documents(
        documents, resolve_tokenizer_path(WORD_TOKENIZER), also_decode=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds 1,024 tokens, and the longest prefix that fits."""
    return count_tokens(
        read_table(spark, data_dir, "documents"),
        resolve_tokenizer_path(BYTE_TOKENIZER),
        TOKEN_LIMIT,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a training sequence of at most 2,048 tokens."""
    return pack_pieces(
        build_training_pieces(read_table(spark, data_dir, "documents")).drop("ids"),
        SEQUENCE_LENGTH,
    )


def build_training_pieces(documents: DataFrame) -> DataFrame:
    """Split documents into pieces of token ``ids`` that fit a training sequence, each with a checksum."""
    pieces = split_into_pieces(
        documents,
        resolve_tokenizer_path(BYTE_TOKENIZER),
        SEQUENCE_LENGTH,
        END_OF_DOCUMENT,
    )
    return pieces.withColumn("ids_crc32", crc32("ids"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings, quantized to steps of 1/64, for the top 20 inner-product neighbours of every 20th one."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", quantize("embedding", 64).alias("vector")
    )
    return top_inner_products(vectors.filter("vec_id % 20 = 0"), vectors, k=20)
