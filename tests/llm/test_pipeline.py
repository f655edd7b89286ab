"""Tests for the pipeline from documents to training sequences. The toxic text and PII are synthetic."""

from random import Random

import pytest

import corpus_pipeline
from skyledger.llm.bpe import decode_documents
from skyledger.llm.queries import BYTE_TOKENIZER
from skyledger.llm.vocabulary import resolve_tokenizer_path
from tests.compare import row_multiset
from tests.llm.corpus import documents, replace_random_words, random_text
from tests.llm.test_packing import assert_gapless

ARTICLE, NOTE, BOOK = (random_text(Random(count), count) for count in (200, 30, 20_000))
ROWS = [
    (1, ARTICLE + " You are a worthless idiot."),
    (2, ARTICLE),
    (3, ARTICLE + "  \n"),
    (4, replace_random_words(Random(0), ARTICLE, 2)),
    (5, NOTE + " mail ada@example.org"),
    (5, NOTE + " mail ada@example.org"),
    (6, BOOK),
    (7, None),
    (8, ""),
    (None, "no id"),
]


def write_tables(spark, data_dir, rows) -> str:
    df = documents(spark, rows).selectExpr(
        "*", "CAST(NULL AS STRING) AS lang", "bigint(length(text)) AS n_chars"
    )
    df.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame([], "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return str(data_dir)


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory) -> dict:
    data_dir = write_tables(spark, tmp_path_factory.mktemp("corpus"), ROWS)
    results = {
        "documents": (docs_df := spark.read.parquet(f"{data_dir}/documents.parquet"))
    }
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        results[name] = docs_df = spark.read.parquet(f"{data_dir}/{name}")
    return results


@pytest.mark.parametrize(
    "name, kept",
    [
        ("toxicity", [None, 2, 3, 4, 5, 5, 6, 7, 8]),
        ("exact_dedup", [None, 3, 4, 5, 6, 7]),
        ("near_dedup", [None, 3, 5, 6, 7]),
        ("pii", [None, 3, 5, 6, 7]),
    ],
)
def test_each_stage_keeps_expected_documents_and_all_columns(stages, name, kept):
    assert [row.doc_id for row in stages[name].orderBy("doc_id").collect()] == kept
    assert stages[name].dtypes == stages["documents"].dtypes
    assert (
        stages[name]
        .filter(
            "NOT n_chars <=> length(text) OR row <> 'own row' OR score <> 'own score'"
        )
        .isEmpty()
    )


def test_packed_sequences_decode_to_redacted_texts(stages):
    packed_df = stages["packing"]
    assert_gapless(packed_df.collect(), 2048)
    decoded_rows = decode_documents(
        packed_df.orderBy("doc_id", "piece"), resolve_tokenizer_path(BYTE_TOKENIZER)
    ).collect()
    # The end-of-document token (ID 0) decodes as an exclamation mark.
    assert (
        "".join(row.decoded for row in decoded_rows)
        == f"no id!{ARTICLE}  \n!{NOTE} mail [EMAIL]!{BOOK}!!"
    )


def test_empty_input(spark, tmp_path):
    assert not row_multiset(
        corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    )
