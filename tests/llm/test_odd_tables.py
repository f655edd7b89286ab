"""Tests for the corpus queries on degenerate and empty tables. All text is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit

from skyledger.llm import queries
from tests.compare import row_multiset
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.llm.test_packing import assert_gapless

# Long runs of these cause excessive backtracking or stack overflows in naive regexes.
REPEATED_FRAGMENTS = [
    "a",
    " ",
    "\n",
    "1",
    "1 ",
    "+1",
    "@",
    "a.",
    ":",
    "x at ",
    "日本語",
    "<",
    "<script ",
    "<html ",
    "<|endoftext|>",
]
TEXTS = [
    *enumerate([None, "", *(fragment * 5000 for fragment in REPEATED_FRAGMENTS)]),
    (-(2**63), "a copy"),
    (2**63 - 1, "a copy"),
]
ROWS = [*TEXTS, (None, None), (None, None)]
VECTORS = [None, [None], [float("nan")], [float("inf")], [], [1.0, 2.0], [1.0]]

TABLES = {
    "documents": (
        "doc_id BIGINT, text STRING, lang STRING",
        [(*row, row[1] and "en") for row in ROWS],
    ),
    "labels": (
        "doc_id BIGINT, toxic INT",
        [(0, 0), (1, 0), (2, 1), (3, None), (None, 1)],
    ),
    "pages": (
        "page_id BIGINT, url STRING, html STRING",
        [(page_id, text, text) for page_id, text in ROWS],
    ),
    "embeddings": (
        "vec_id BIGINT, embedding ARRAY<FLOAT>",
        [*zip(range(0, 140, 20), VECTORS), (None, [1.0])],
    ),
}
EXTRA_COLUMNS = [
    *CONFLICTING_COLUMNS,
    "held_out",
    "host",
    "length",
    "offset",
    "piece",
    "query_id",
    "vector",
    "with.dot",
]


def write_tables(spark, data_dir, filled: bool) -> str:
    for name, (schema, rows) in TABLES.items():
        df = spark.createDataFrame(rows if filled else [], schema)
        extra_columns = (lit("extra").alias(column) for column in EXTRA_COLUMNS)
        df.select("*", *extra_columns).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def degenerate(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("degenerate"), filled=True)


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory) -> str:
    return write_tables(spark, tmp_path_factory.mktemp("empty"), filled=False)


@pytest.mark.parametrize(
    "query",
    [
        queries.bpe_round_trip,
        queries.exact_duplicates,
        queries.near_duplicates,
        queries.page_languages,
        queries.personal_data,
        queries.repeated_passages,
        queries.token_budget,
        queries.toxicity_scores,
    ],
)
def test_returns_one_row_per_input_row(spark, degenerate, empty, query):
    assert Counter(row[0] for row in query(spark, degenerate).collect()) == Counter(
        row_id for row_id, _ in ROWS
    )
    assert not query(spark, empty).collect()


def test_every_row_is_packed(spark, degenerate, empty):
    pieces = queries.packed_sequences(spark, degenerate).collect()
    assert_gapless(pieces, queries.SEQUENCE_LENGTH)
    assert Counter(row.doc_id for row in pieces if row.piece == 0) == Counter(
        doc_id for doc_id, _ in ROWS
    )
    assert not queries.packed_sequences(spark, empty).collect()


def test_only_finite_vectors_are_searched(spark, degenerate, empty):
    assert row_multiset(queries.nearest_embeddings(spark, degenerate)) == Counter(
        [
            (80, 1, 100, 0),
            (80, 2, 120, 0),
            (100, 1, 120, 4096),
            (100, 2, 80, 0),
            (120, 1, 100, 4096),
            (120, 2, 80, 0),
        ]
    )
    assert not queries.nearest_embeddings(spark, empty).collect()
