"""Tests for encoding, decoding and prefix token counts, using the tokenizers library as the reference."""

import json
from collections import Counter
from functools import cache
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import zeroifnull
from tokenizers import Tokenizer

from skyledger.llm.bpe import Codec, BpeMerger, decode_documents, encode_documents
from skyledger.llm.packing import encode_fast
from skyledger.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from skyledger.llm.token_counts import (
    PrefixCounter,
    count_tokens,
    longest_prefix_within,
    build_prefix_tables,
)
from skyledger.llm.vocabulary import BoundedCache, Vocabulary, resolve_tokenizer_path
from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, with_edge_case_ids

parametrize_tokenizers = pytest.mark.parametrize(
    "name", [WORD_TOKENIZER, BYTE_TOKENIZER]
)
ROWS = with_edge_case_ids(EDGE_CASE_TEXTS)
LONG_ROWS = [
    (100, random_text(Random(0), 30_000)),
    (101, "ab" * 40_000),
    (102, " " * 50_000 + "x"),
]
FRAGMENTS = [
    " ",
    "  ",
    "\n",
    "\xa0",
    "'",
    "re",
    "ll",
    "s",
    "the",
    "ING",
    "7",
    ".",
    "é",
    "\u0301",
    "Σ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8"), max_size=14
).map("".join)


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


@cache
def definition_of(name: str) -> str:
    return Path(resolve_tokenizer_path(name)).read_text(encoding="utf-8")


@cache
def own(kind: type, name: str):
    return kind(Vocabulary(definition_of(name)))


def reference_token_ids(text: str | None, name: str = BYTE_TOKENIZER) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def prefix_token_counts(text: str | None) -> list[int]:
    return [
        len(reference_token_ids((text or "")[:end]))
        for end in range(len(text or "") + 1)
    ]


@parametrize_tokenizers
def test_document_encoding_and_decoding_match_reference(spark, name):
    expected = Counter()
    for doc_id, text in ROWS + LONG_ROWS:
        ids = reference_token_ids(text, name)
        expected[
            doc_id,
            len(ids),
            np.array(ids, "<u4").tobytes(),
            library(name).decode(ids, False),
        ] += 1
    assert (
        row_multiset(
            encode_documents(
                documents(spark, ROWS + LONG_ROWS),
                resolve_tokenizer_path(name),
                also_decode=True,
            )
        )
        == expected
    )


def test_byte_level_round_trip_is_lossless(spark):
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    decoded_df = decode_documents(encode_documents(documents(spark, ROWS), path), path)
    assert row_multiset(decoded_df) == Counter(
        (doc_id, text or "") for doc_id, text in ROWS
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(spark):
    ids = [reference_token_ids("🙂")[0], 4_000_000, *reference_token_ids("ok")]
    df = spark.createDataFrame(
        [(1, np.array(ids, "<u4").tobytes()), (2, None)], "doc_id BIGINT, ids BINARY"
    )
    assert row_multiset(
        decode_documents(df, resolve_tokenizer_path(BYTE_TOKENIZER))
    ) == Counter([(1, "\ufffdok"), (2, "")])


@parametrize_tokenizers
@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_token_ids_match_reference_for_arbitrary_text(name, text):
    assert np.frombuffer(
        own(Codec, name).encode(text), "<u4"
    ).tolist() == reference_token_ids(text, name)
    assert next(
        encode_fast(definition_of(name), [text])
    ).tolist() == reference_token_ids(text, name)


def test_merges_lowest_rank_first_then_leftmost():
    merge = BpeMerger([(1, 2, 12), (0, 1, 10), (0, 0, 100)])
    assert merge([0, 1, 2]) == [0, 12]
    assert merge([0, 0, 0]) == [100, 0]
    assert merge([]) == []


@settings(max_examples=400, deadline=None)
@given(text=TEXTS)
def test_prefix_counts_match_reference_for_arbitrary_text(text):
    assert own(PrefixCounter, BYTE_TOKENIZER)(text).tolist() == prefix_token_counts(
        text
    )


def test_prefix_tables_support_per_row_token_budgets(spark):
    prefix_tables_df = build_prefix_tables(
        documents(spark, ROWS), resolve_tokenizer_path(BYTE_TOKENIZER)
    )
    results = prefix_tables_df.withColumn(
        "chars", longest_prefix_within("prefix_tokens", zeroifnull("doc_id"))
    ).collect()
    expected = Counter()
    for doc_id, text in ROWS:
        counts = prefix_token_counts(text)
        expected[
            doc_id,
            tuple(counts),
            max(end for end, count in enumerate(counts) if count <= (doc_id or 0)),
        ] += 1
    assert (
        Counter((row.doc_id, tuple(row.prefix_tokens), row.chars) for row in results)
        == expected
    )


def test_counts_and_truncation_points(spark):
    expected = Counter()
    for doc_id, text in ROWS + LONG_ROWS:
        counts, total = prefix_token_counts((text or "")[:400]), len(
            reference_token_ids(text)
        )
        prefix_length = max(end for end, count in enumerate(counts) if count <= 4)
        expected[
            doc_id,
            len((text or "").encode()),
            total,
            total > 4,
            prefix_length,
            counts[prefix_length],
        ] += 1
    assert (
        row_multiset(
            count_tokens(
                documents(spark, ROWS + LONG_ROWS),
                resolve_tokenizer_path(BYTE_TOKENIZER),
                limit=4,
            )
        )
        == expected
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    path = resolve_tokenizer_path(BYTE_TOKENIZER)
    assert (
        encode_documents(empty_df, path).isEmpty()
        and count_tokens(empty_df, path, 8).isEmpty()
    )


def test_rejects_unsupported_tokenizer_config(spark, tmp_path):
    config = json.loads(definition_of(BYTE_TOKENIZER))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "spaced.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="white space"):
        encode_documents(documents(spark, []), str(tmp_path / "spaced.json"))
    with pytest.raises(ValueError, match="plain"):
        own(PrefixCounter, WORD_TOKENIZER)


def test_word_cache_is_bounded():
    word_cache = BoundedCache(str.upper, capacity=16)
    assert all(
        word_cache[word] == word.upper()
        for word in random_text(Random(1), 200).split() + ["x" * 1000]
    )
    assert len(word_cache) <= 16 and "x" * 1000 not in word_cache
