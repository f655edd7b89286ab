"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

from collections import Counter
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from skyledger.llm.toxicity import (
    DEFAULT_MODEL,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from skyledger.llm.toxicity_grammar import (
    CASCADE,
    GRAMMAR,
    THREAT_TERM,
    Matcher,
    Symbol,
)
from tests.compare import row_multiset
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_edge_case_ids,
    words,
)

LABELS_SCHEMA = "doc_id BIGINT, toxic INT"


@pytest.mark.parametrize(
    "text, matches",
    [
        ("What a stupid idea", [("stupid*", 1)]),
        ("You are an IDIOT!", [("idiot*", 2)]),
        ("you’re such a loser", [("loser*", 2.5)]),
        ("You are not an idiot", [("idiot*", 0.2)]),
        ("No, you idiots", [("idiot*", 2)]),
        ("It is not. Idiot.", [("idiot*", 1)]),
        ("She said you are a moron", [("moron*", 0.5)]),
        ('The word "moron" is vile', [("moron*", 0.25), ("vile", 1)]),
        ("I am going to hurt you", [(THREAT_TERM, 1)]),
        ("Ich werde dich umbringen", [(THREAT_TERM, 1)]),
        ("I will never hurt you", [(THREAT_TERM, 0.1)]),
        ("He wrote: I will kill you", [(THREAT_TERM, 0.25)]),
        ("This will kill the process for you", []),
        ("an oxymoron in the trashcan", []),
    ],
)
def test_match_weight_depends_on_context(text, matches):
    assert [
        match
        for clause in Matcher(DEFAULT_MODEL.weights).clauses(text)
        for match in clause.matches
    ] == matches


@given(st.lists(st.sampled_from(Symbol), max_size=12))
def test_composed_grammar_matches_sequential_transducers(symbols):
    def apply_transducer(transducer, weighted_symbols):
        state, output = 0, []
        for symbol, weight in weighted_symbols:
            state, symbol, factor = transducer.arcs[state][symbol]
            output.append((symbol, weight * factor))
        return output

    inputs = expected = [(symbol, 1.0) for symbol in symbols]
    for stage in CASCADE:
        expected = apply_transducer(stage, expected)
    assert apply_transducer(GRAMMAR, inputs) == expected


def test_scores_edge_case_rows_and_drops_only_toxic_documents(spark):
    clean_rows = with_edge_case_ids(
        [*EDGE_CASE_TEXTS, "Take out the trash.", "You are not stupid."]
    )
    toxic_rows = [
        (50, "calm words " * 200_000 + "you moron"),
        (51, "You fool. You jerk."),
        (None, "I'll shoot him"),
    ]
    documents_df = documents(spark, clean_rows + toxic_rows)
    scores = {row.doc_id: row for row in score_toxicity(documents_df).collect()}
    assert (
        0 < scores[0].score == scores[1].score < 0.1 and scores[0].worst_clause is None
    )
    assert (scores[51].n_clauses, scores[51].worst_clause) == (2, "you fool.")
    assert row_multiset(drop_toxic(documents_df, DEFAULT_MODEL, 0.3)) == row_multiset(
        documents(spark, clean_rows)
    )


@pytest.mark.parametrize("examples_per_class", [10_000, 60])
def test_learns_new_toxic_terms_and_detects_them_in_held_out_documents(
    spark, examples_per_class
):
    rng = Random(8)
    neutral_words = words(rng, 400)
    toxic_words = [
        "grolk",
        "snarfel",
        *(f"zubwa{suffix}" for suffix in words(rng, 300)),
    ]

    def make_text(is_toxic: bool) -> str:
        tokens = rng.choices(neutral_words, k=60) + rng.choices(
            toxic_words, [100, 100, *[1] * 300], k=3 * is_toxic
        )
        return " ".join(rng.sample(tokens, len(tokens)))

    rows = [(doc_id, make_text(doc_id % 8 == 0)) for doc_id in range(1200)]
    # Rare benign words in a heavily duplicated toxic document must not be learned as toxic terms.
    benign_text = random_text(rng, 40)
    rows += [
        (-8 * n, f"{benign_text} grolk snarfel grolk {n}") for n in range(1, 20)
    ] + [(1201, benign_text)]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id, _ in rows if doc_id < 800]
    labels += [(None, 1), (3, None), (8, 0), (5, 7)]
    documents_df = documents(spark, rows + rows[:3])
    model = fit_toxicity_model(
        documents_df, spark.createDataFrame(labels, LABELS_SCHEMA), examples_per_class
    )
    held_out = score_toxicity(documents_df, model).filter("doc_id >= 800").collect()
    confusion_matrix = Counter(
        (row.score >= 0.3, row.doc_id % 8 == 0) for row in held_out
    )
    assert confusion_matrix == {(True, True): 50, (False, False): 351}


def test_fit_returns_default_model_for_single_class_labels(spark):
    assert (
        fit_toxicity_model(
            documents(spark, [(1, "calm")]),
            spark.createDataFrame([(1, 0)], LABELS_SCHEMA),
        )
        == DEFAULT_MODEL
    )
    assert score_toxicity(documents(spark, [])).isEmpty()
