"""Tests for splitting documents into pieces and packing them into sequences."""

from collections import Counter, defaultdict
from itertools import accumulate, combinations
from math import ceil
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id
from tokenizers import Tokenizer

from skyledger.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from skyledger.llm.packing_plan import _PieceInventory, best_fit, plan_sequences
from skyledger.llm.queries import BYTE_TOKENIZER
from skyledger.llm.vocabulary import resolve_tokenizer_path
from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, with_edge_case_ids


def count_sequences(patterns) -> int:
    return sum(pattern.repeats for pattern in patterns)


def assert_gapless(rows, capacity: int) -> int:
    sequences = defaultdict(list)
    for row in rows:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in map(sorted, sequences.values()):
        *starts, end = accumulate((length for _, length in pieces), initial=0)
        assert [offset for offset, _ in pieces] == starts and end <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


def test_pieces_cover_each_token_once_and_only_first_is_partial(spark):
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, " a" * 15, " a" * 16, " a" * 31, "spam and eggs " * 40_000]
    )
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    expected = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        ends = range(len(ids), 0, -16)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id,
                piece_index,
                start,
                end - start,
                np.array(ids[start:end], "<u4").tobytes(),
            ] += 1
    assert (
        row_multiset(
            split_into_pieces(
                documents(spark, rows),
                resolve_tokenizer_path(BYTE_TOKENIZER),
                16,
                end_id=0,
            )
        )
        == expected
    )


def test_sequences_are_gapless_nearly_full_and_preserve_pieces(spark):
    rng = Random(6)
    rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, *(random_text(rng, rng.randint(1, 60)) for _ in range(400))]
    )
    pieces_df = split_into_pieces(
        documents(spark, rows), resolve_tokenizer_path(BYTE_TOKENIZER), 128, end_id=0
    )
    packed_df = pack_pieces(pieces_df, 128)
    assert row_multiset(packed_df, *pieces_df.columns) == row_multiset(pieces_df)
    packed_rows = packed_df.collect()
    assert (
        assert_gapless(packed_rows, 128)
        <= 1.02 * sum(row.length for row in packed_rows) / 128
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(packed_df).collect()
    }
    for row in packed_rows:
        sequence = sequences[row.sequence_id]
        assert sequence.ids[4 * row.offset :].startswith(row.ids)
        assert sequence.doc_ids[sequence.offsets.index(row.offset)] == row.doc_id


def test_skewed_piece_length_is_spread_across_partitions(
    spark, without_coalescing, without_broadcasts
):
    pieces_df = spark.range(6000).selectExpr(
        "id AS doc_id",
        "0 AS piece",
        "IF(id % 4 = 0, 1, 3) AS length",
        "'own' AS rank",
        "'old' AS offset",
    )
    packed_rows = (
        pack_pieces(pieces_df, 10).withColumn("task", spark_partition_id()).collect()
    )
    assert assert_gapless(packed_rows, 10) == 1500 and {
        row.rank for row in packed_rows
    } == {"own"}
    assert max(Counter(row.task for row in packed_rows).values()) < 4000


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(
            spark.createDataFrame(
                [(1, 0, length), (2, 0, 5)], "doc_id INT, piece INT, length INT"
            ),
            10,
        )


def test_empty_input(spark):
    assert pack_pieces(
        split_into_pieces(
            documents(spark, []), resolve_tokenizer_path(BYTE_TOKENIZER), 16, 0
        ),
        16,
    ).isEmpty()


def test_exact_complements_use_fewer_sequences_than_best_fit():
    histogram = {51: 600, 27: 600, 26: 600, 23: 1200}
    assert (
        count_sequences(plan_sequences(histogram, 100)),
        count_sequences(best_fit(histogram, 100)),
    ) == (900, 1100)


def test_packing_is_near_optimal_when_gaps_need_more_than_three_pieces():
    lengths = Random(1).choices(range(150, 500), k=5000)
    planned_count, best_fit_count = (
        count_sequences(planner(Counter(lengths), 2048))
        for planner in (plan_sequences, best_fit)
    )
    assert planned_count <= ceil(sum(lengths) / 2048) + 1 < best_fit_count


@given(st.dictionaries(st.integers(1, 40), st.integers(1, 4) | st.integers(1, 10**12)))
def test_plan_uses_each_piece_once_with_size_bounded_by_distinct_lengths(histogram):
    patterns = plan_sequences(histogram, 40)
    used_counts = Counter()
    for pieces, repeats in patterns:
        assert repeats > 0 and 0 < sum(pieces.elements()) <= 40
        used_counts.update(
            {length: count * repeats for length, count in pieces.items()}
        )
    assert used_counts == Counter(histogram) and len(patterns) <= 6 * len(histogram)
    assert count_sequences(patterns) <= 2 * ceil(
        sum(length * count for length, count in histogram.items()) / 40
    )


@given(st.lists(st.integers(1, 20), min_size=1, max_size=9))
def test_inventory_finds_complement_iff_one_exists(lengths):
    first, *others = lengths
    complements = [
        subset
        for size in range(4)
        for subset in combinations(others, size)
        if first + sum(subset) == 20
    ]
    actual = _PieceInventory(Counter(lengths), 20).completed(first, 3)
    assert actual in (
        [
            Counter([first, *subset])
            for subset in complements
            if len(subset) == len(complements[0])
        ]
        or [None]
    )
