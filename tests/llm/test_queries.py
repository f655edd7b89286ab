"""End-to-end tests for the corpus queries on full tables."""

from collections import Counter
from hashlib import sha256
from zlib import crc32

import duckdb
import numpy as np
import pytest

from skyledger.llm import definitions, queries
from tests.compare import row_multiset
from tests.llm import test_repeats
from tests.llm.test_packing import assert_gapless
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_tokens import reference_token_ids, library


@pytest.fixture(scope="module")
def texts(spark, small_dir) -> dict[int, str]:
    return dict(
        queries.read_table(spark, small_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )


def sha256_hex(value: bytes | str) -> str:
    return sha256(value.encode() if isinstance(value, str) else value).hexdigest()


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicates, definitions.EXACT_DUPLICATES_SQL),
        (queries.near_duplicates, definitions.NEAR_DUPLICATES_SQL),
        (queries.nearest_embeddings, definitions.NEAREST_EMBEDDINGS_SQL),
    ],
    ids=["exact", "near", "embeddings"],
)
def test_query_matches_reference_sql(spark, medium_dir, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.read_parquet(f"{medium_dir}/{name}.parquet").create_view(name)
        actual = connection.from_arrow(query(spark, medium_dir).toArrow())
        expected = connection.sql(statement)
        assert (actual.columns, actual.types) == (expected.columns, expected.types)
        assert Counter(actual.fetchall()) == Counter(expected.fetchall())


def test_repeated_passages(spark, small_dir, texts):
    expected = test_repeats.brute_force_repeats(list(texts.items()), 50)
    assert row_multiset(queries.repeated_passages(spark, small_dir)) == Counter(
        (
            doc_id,
            num_bytes,
            num_bytes - len(retained_bytes),
            len(spans),
            sha256_hex(retained_bytes),
        )
        for doc_id, num_bytes, spans, retained_bytes in expected
    )


def test_bpe_round_trip(spark, small_dir, texts):
    encoded = {
        doc_id: reference_token_ids(text, queries.WORD_TOKENIZER)
        for doc_id, text in texts.items()
    }
    decode = library(queries.WORD_TOKENIZER).decode
    assert row_multiset(queries.bpe_round_trip(spark, small_dir)) == Counter(
        (
            doc_id,
            len(ids),
            sha256_hex(np.array(ids, "<u4").tobytes()),
            sha256_hex(decode(ids, False)),
        )
        for doc_id, ids in encoded.items()
    )


def test_token_budget(spark, small_dir, texts):
    assert row_multiset(
        queries.token_budget(spark, small_dir),
        "doc_id",
        "n_bytes",
        "n_tokens",
        "over_limit",
    ) == Counter(
        (
            doc_id,
            len(text.encode()),
            num_tokens := len(reference_token_ids(text)),
            num_tokens > 1024,
        )
        for doc_id, text in texts.items()
    )


def test_packed_sequences(spark, small_dir, texts):
    rows = queries.packed_sequences(spark, small_dir).collect()
    encoded = {
        doc_id: np.array([*reference_token_ids(text), 0], "<u4")
        for doc_id, text in texts.items()
    }
    assert all(
        row.ids_crc32 == crc32(encoded[row.doc_id][row.start :][: row.length])
        for row in rows
    )
    total_tokens = sum(map(len, encoded.values()))
    assert (
        sum(row.length for row in rows) == total_tokens
        and assert_gapless(rows, 2048) < total_tokens / 2048 + 2
    )


def test_personal_data(spark, small_dir, texts):
    rows = queries.personal_data(spark, small_dir).collect()
    assert len(rows) == len(texts) and any(row.spans for row in rows)
    for doc_id, *counts, base_sha256, actual_spans in rows:
        expected_spans = reference_pii_spans(texts[doc_id])
        serialized = [":".join(map(str, span)) for span in expected_spans]
        assert counts == [
            sum(span[0] == pii_type for span in expected_spans)
            for pii_type in ("email", "ip", "card", "phone")
        ]
        assert base_sha256 == sha256_hex(",".join(serialized)) and set(
            serialized
        ) <= set(actual_spans.split(","))
        assert bool(actual_spans) == bool(expected_spans)


def test_toxicity_on_held_out_labels(spark, medium_dir):
    scores_df = queries.toxicity_scores(spark, medium_dir)
    assert all(
        row.held_out == (crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores_df.collect()
    )
    assert (
        queries.read_training_labels(spark, medium_dir)
        .join(scores_df.filter("held_out"), "doc_id")
        .isEmpty()
    )
    held_out_df = scores_df.filter("held_out").join(
        queries.read_table(spark, medium_dir, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(held_out_df, "predicted", "toxic")
    assert (
        confusion_matrix[1, 1] >= 4 * confusion_matrix[0, 1]
        and confusion_matrix[1, 1] >= 4 * confusion_matrix[1, 0]
    )


def test_page_languages_match_held_out_labels_in_url_path(spark, medium_dir):
    labels_df = queries.read_table(spark, medium_dir, "pages").selectExpr(
        "page_id", "split(url, '/')[3] AS truth"
    )
    result_df = queries.page_languages(spark, medium_dir).join(labels_df, "page_id")
    assert result_df.filter("lang = truth").count() >= 0.95 * labels_df.count()
