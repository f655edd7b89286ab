"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm.boosting import fit_calibration, fit_forest, sigmoid
from skyledger.llm.pii import find_personal_data, fit_detector, redact_personal_data
from skyledger.llm.pii_examples import generate_synthetic_examples
from skyledger.llm.pii_rules import find_rule_based_spans
from tests.compare import row_multiset
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, with_edge_case_ids

FRAGMENTS = [
    *"a@.-+ ()1é٣",
    "b.c",
    "@x.y",
    "255",
    "256",
    "0007",
    "1.2.3",
    "4111 1111",
    "11111111",
    "+1 555",
    "0100199",
]


def reference_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(value: str) -> list[int]:
        return [int(character) for character in value if character.isdigit()]

    def is_luhn_valid(digits: list[int]) -> bool:
        return (
            sum(digits[::-2]) + sum(2 * n - 9 * (n > 4) for n in digits[-2::-2])
        ) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 13 <= len(extract_digits(value)) <= 19
            and is_luhn_valid(extract_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 9 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (pii_type, *m.span())
        for pii_type, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


@pytest.fixture(scope="module")
def corpus(spark):
    return documents(
        spark,
        with_edge_case_ids(
            [*EDGE_CASE_TEXTS, *(random_text(Random(seed), 60) for seed in range(50))]
        ),
    )


@pytest.fixture(scope="module")
def detector(corpus):
    return fit_detector(generate_synthetic_examples(corpus))


@settings(max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=16).map("".join))
def test_linear_time_rules_match_reference_regexes(text):
    assert list(find_rule_based_spans(text)) == reference_pii_spans(text)


def test_model_redacts_pii_missed_by_rules_and_preserves_other_numbers(spark, detector):
    redactions = {
        "write to ada@mail.example.org.": "write to [EMAIL].",
        "write to ada [at] example [dot] org today": "write to [EMAIL] today",
        "an jürgen@example.de senden": "an [EMAIL] senden",
        "Call (415) 555-0134 or +1 415 555 0199 now": "Call [PHONE] or [PHONE] now",
        "phone: 4155550134": "phone: [PHONE]",
        "order: 4155550134": None,
        "paid with 4111111111111111 192.0.2.17 logged": "paid with [CARD] [IP] logged",
        "from 2001:db8:85a3::8a2e:7 at night": "from [IP] at night",
        "SSN 123-45-6789, IBAN DE89 3704 0044 0532 0130 00.": "SSN [SSN], IBAN [IBAN].",
        "On 2021-03-14 some 1 250 000 people paid 123456.78 for ISBN 978-3-161-48410-0": None,
        "From 1914-1918, at 12:30:45, see std::vector": None,
    }
    redacted_df = redact_personal_data(
        documents(spark, list(enumerate(redactions))), detector
    )
    assert [row.text for row in redacted_df.orderBy("doc_id").collect()] == [
        redacted or original for original, redacted in redactions.items()
    ]


def test_precision_and_recall_on_held_out_examples(corpus, detector):
    examples = generate_synthetic_examples(corpus, 2000, seed=1)
    true_spans = {
        (index, *span) for index, (_, spans) in enumerate(examples) for span in spans
    }
    predictions = detector.find([text for text, _ in examples])
    predicted_spans = [
        (index, *span) for index, spans in enumerate(predictions) for span in spans
    ]
    model_spans = {span[:4] for span in predicted_spans if not span[4]}
    assert (
        len(model_spans & true_spans) >= 0.97 * len(model_spans)
        and len(model_spans) > 500
    )
    assert len({span[:4] for span in predicted_spans} & true_spans) >= 0.93 * len(
        true_spans
    )


def test_edge_case_rows_preserve_rule_based_spans_and_other_columns(spark, detector):
    long_rows = [
        (50, "a" * 500_000 + " 🙂 x@y.zz"),
        (51, "7" * 300_000),
        (52, "@" * 100_000),
        (53, "+4222222222222"),
    ]
    clean_rows = with_edge_case_ids(EDGE_CASE_TEXTS)
    results = find_personal_data(
        documents(spark, clean_rows + long_rows), detector
    ).collect()
    assert Counter(
        (row.doc_id, *(span[:4] for span in row.spans)) for row in results
    ) == Counter(
        [(doc_id,) for doc_id, _ in clean_rows]
        + [
            (50, ("email", 500_003, 500_009, True)),
            (51,),
            (52,),
            (53, ("card", 1, 14, True), ("phone", 0, 14, True)),
        ]
    )
    redacted_df = redact_personal_data(
        documents(spark, clean_rows + long_rows[3:]), detector
    )
    assert row_multiset(redacted_df) == row_multiset(
        documents(spark, [*clean_rows, (53, "[PHONE]")])
    )


def test_empty_input(spark):
    empty_df = documents(spark, [])
    assert find_personal_data(
        empty_df, fit_detector(generate_synthetic_examples(empty_df, 200))
    ).isEmpty()


def test_boosted_trees_learn_interaction_and_calibration_recovers_probabilities():
    rng = np.random.default_rng(0)
    features = rng.integers(0, 8, (12_000, 3))
    true_probs = np.where((features[:, 0] > 2) & (features[:, 1] < 5), 0.9, 0.2)
    labels = rng.random(len(features)) < true_probs
    margins = fit_forest(features[:8000], labels[:8000], trees=4, depth=2).margins(
        features[8000:]
    )
    calibrated_probs = sigmoid(
        np.polyval(fit_calibration(margins, labels[8000:]), margins)
    )
    assert (
        np.abs(calibrated_probs - true_probs[8000:]).mean()
        < 0.02
        < np.abs(sigmoid(margins) - true_probs[8000:]).mean()
    )
