"""Tests for repeated passage detection and removal against a brute-force sliding-window reference."""

import re
from collections import Counter, defaultdict
from math import inf
from random import Random

import pytest

from skyledger.llm.repeats import find_repeats, remove_repeats
from skyledger.llm.suffix_array import iter_lcp_intervals
from tests.compare import row_multiset
from tests.llm.corpus import documents, replace_random_words, random_text


def brute_force_repeats(
    rows: list[tuple[int | None, str | None]], window: int
) -> Counter:
    texts = [
        (doc_id, inf if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = defaultdict(lambda: inf)
    results = Counter()
    for _, sort_key, text in texts:
        for start in range(len(text) - window + 1):
            first_seen[text[start : start + window]] = min(
                first_seen[text[start : start + window]], sort_key
            )
    for doc_id, sort_key, text in texts:
        removal_mask = bytearray(len(text))
        for start in range(len(text) - window + 1):
            if first_seen[text[start : start + window]] < sort_key:
                removal_mask[start : start + window] = b"x" * window
        spans = tuple(match.span() for match in re.finditer(b"x+", removal_mask))
        results[
            doc_id,
            len(text),
            spans,
            bytes(
                byte for byte, is_removed in zip(text, removal_mask) if not is_removed
            ),
        ] += 1
    return results


def corpus() -> list[tuple[int | None, str | None]]:
    rng = Random(4)
    line = random_text(rng, 12)
    passage = random_text(rng, 70)
    page = random_text(rng, 300)
    texts = [
        None,
        "",
        "short",
        "short",
        page,
        page,
        *(replace_random_words(rng, page, 12) for _ in range(8)),
    ]
    texts += [
        f"\n{line}\n".join(random_text(rng, rng.randint(0, 9)) for _ in range(2))
        for _ in range(60)
    ]
    texts += [
        random_text(rng, 5) + passage[rng.randint(0, 150) : rng.randint(180, 400)]
        for _ in range(30)
    ]
    texts += ["".join(rng.choices("a\0", [9, 1], k=200)) for _ in range(12)]
    texts += [
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "ab" * 80,
        "ba" * 30,
        "\0" * 70,
        "\0" * 50,
        "é" * 26 + "è",
        "é" * 26 + "ê",
    ]
    texts += [
        (repeated_text := random_text(rng, 20)) + repeated_text,
        passage[:25],
        passage[25:50],
    ]
    rng.shuffle(texts)
    same_id_text = random_text(rng, 20)
    return [
        *enumerate(texts, -3),
        (None, page),
        (None, same_id_text),
        (None, same_id_text),
        (500, same_id_text[::-1]),
        (500, same_id_text[::-1]),
    ]


def collect_removals(df, **options) -> Counter:
    rows = remove_repeats(df, **options).collect()
    return Counter(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.spans)), bytes(row.kept))
        for row in rows
    )


@pytest.mark.parametrize(
    "window, sizing",
    [
        (50, {}),
        (50, {"chunk_bytes": 3000}),
        (50, {"chunk_bytes": 3000, "crowd": 9}),
        (17, {"chunk_bytes": 9000}),
        (200, {}),
    ],
)
def test_removal_matches_brute_force_regardless_of_partitioning(spark, window, sizing):
    rows = corpus()
    assert collect_removals(
        documents(spark, rows), min_length=window, **sizing
    ) == brute_force_repeats(rows, window)


def test_very_long_texts(spark):
    rng = Random(5)
    long_text = random_text(rng, 50_000)
    rows = [
        (1, long_text),
        (2, replace_random_words(rng, long_text, 3000)),
        (3, "z" * 200_000),
        (4, "y" + "z" * 150_000),
    ]
    assert collect_removals(
        documents(spark, rows), chunk_bytes=300_000
    ) == brute_force_repeats(rows, 50)


@pytest.mark.parametrize("crowd", [9, 20_000])
def test_group_lists_all_passage_occurrences(spark, crowd):
    rows = [(doc_id, text or "") for doc_id, text in corpus() if doc_id is not None]
    groups = defaultdict(list)
    for row in find_repeats(
        documents(spark, rows), chunk_bytes=5000, crowd=crowd
    ).collect():
        groups[bytes(row.passage), row.occurrences, row.first_doc_id].append(
            (row.doc_id, row.start)
        )
    assert max(map(len, groups.values())) >= 60
    for (passage, occurrences, first_doc_id), positions in groups.items():
        pattern = re.compile(b"(?=" + re.escape(passage) + b")")
        matching_docs = [
            (doc_id, text.encode()) for doc_id, text in rows if passage in text.encode()
        ]
        expected = sorted(
            (doc_id, match.start())
            for doc_id, text in matching_docs
            for match in pattern.finditer(text)
        )
        assert len(passage) >= 50 and sorted(positions) == expected
        assert (occurrences, first_doc_id) == (len(expected), expected[0][0])


def collect_repeated_passages(df, **options) -> Counter:
    return row_multiset(
        find_repeats(df, **options).selectExpr(
            "string(passage)", "occurrences", "doc_id", "start"
        )
    )


@pytest.mark.parametrize("sizing", [{}, {"chunk_bytes": 9000, "crowd": 3}])
def test_long_passage_is_reported_as_one_maximal_repeat(spark, sizing):
    long_text = random_text(Random(1), 2000)
    short_text = random_text(Random(2), 40)
    num_bytes = len(long_text.encode())
    rows = [
        (1, f"{long_text}1{short_text}"),
        (2, f"22{long_text}2{short_text}2"),
        (3, None),
    ]
    assert collect_repeated_passages(documents(spark, rows), **sizing) == Counter(
        [
            (long_text, 2, 1, 0),
            (long_text, 2, 2, 2),
            (short_text, 2, 1, num_bytes + 1),
            (short_text, 2, 2, num_bytes + 3),
        ]
    )


def test_nested_repeat_forms_separate_group(spark):
    page = random_text(Random(3), 100).replace("é", "e")
    excerpt = page[200:260]
    assert collect_repeated_passages(
        documents(spark, [(1, page), (2, page), (3, f"<{excerpt}>")])
    ) == Counter(
        [
            (page, 2, 1, 0),
            (page, 2, 2, 0),
            (excerpt, 3, 1, 200),
            (excerpt, 3, 2, 200),
            (excerpt, 3, 3, 1),
        ]
    )


def test_passages_from_rows_with_duplicate_ids_stay_separate(spark):
    rows = [
        (doc_id, random_text(Random(seed), 50))
        for seed, doc_id in enumerate([None, None, 7, 7])
    ] * 2
    assert collect_repeated_passages(documents(spark, rows)) == Counter(
        (text, 2, doc_id, 0) for doc_id, text in rows
    )


def test_texts_are_shuffled_once(spark):
    result_df = remove_repeats(documents(spark, corpus()))
    result_df.collect()
    final_plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert len(re.findall(r"ReusedExchange \[doc_id", final_plan)) == 2


def test_lcp_intervals_for_banana():
    # LCP array for the sorted suffixes: a, ana, anana, banana, na, nana.
    assert list(iter_lcp_intervals([1, 3, 0, 0, 2])) == [
        (3, 1, 3),
        (1, 0, 3),
        (2, 4, 6),
        (0, 0, 6),
    ]


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")], [(1, random_text(Random(0), 30))]]
)
def test_input_without_repeats(spark, rows):
    assert collect_removals(documents(spark, rows)) == brute_force_repeats(rows, 50)
    assert not collect_repeated_passages(documents(spark, rows))
