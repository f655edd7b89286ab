"""PII detection and redaction: generate candidate spans, score them with boosted trees, and filter by threshold.

Rule-based matches are always included. The model adds what the rules miss: national phone numbers, obfuscated email
addresses, IPv6 addresses, bank accounts, social security numbers, and values that run into an adjacent number.
"""

from collections.abc import Iterator, Sequence
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, struct

from skyledger.llm.batches import map_texts
from skyledger.llm.boosting import Forest, fit_calibration, fit_forest, sigmoid
from skyledger.llm.columns import select_texts, sanitize_text
from skyledger.llm.pii_candidates import extract_features, generate_candidates
from skyledger.llm.pii_examples import Example
from skyledger.llm.pii_rules import KINDS, find_rule_based_spans

_CANDIDATES_PER_BATCH = 20_000


class PiiFinding(NamedTuple):
    kind: str
    start: int
    end: int
    certain: bool
    probability: float


class PiiDetector(NamedTuple):
    """Boosted trees with a linear calibration of their margins and a minimum redaction probability per PII kind."""

    forest: Forest
    calibration: np.ndarray
    thresholds: dict[str, float]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(np.polyval(self.calibration, self.forest.margins(features)))

    def find(self, texts: list[str]) -> list[list[PiiFinding]]:
        """Return the findings for each text, sorted by kind and then by position."""
        accepted = [[] for _ in texts]
        candidates = (
            (row, span)
            for row, text in enumerate(texts)
            for span in generate_candidates(text)
        )
        while batch := list(islice(candidates, _CANDIDATES_PER_BATCH)):
            probabilities = self.probabilities(
                _to_feature_matrix(
                    [extract_features(texts[row], span) for row, span in batch]
                )
            )
            for (row, span), probability in zip(batch, probabilities.tolist()):
                if probability >= self.thresholds[span.kind]:
                    accepted[row].append(PiiFinding(*span, False, probability))
        return list(map(_select_findings, texts, accepted))


def fit_detector(examples: Sequence[Example], precision: float = 0.99) -> PiiDetector:
    """Train a detector on 75% of the annotated texts and calibrate it on the rest.

    Each kind's threshold is the lowest probability at which held-out candidates reach ``precision``, with a floor of
    0.5. For corpora without annotations, ``pii_examples.generate_synthetic_examples`` builds a fixed-size training set.
    """
    candidates = [
        (index, span)
        for index, (text, _) in enumerate(examples)
        for span in generate_candidates(text)
    ]
    if not candidates:
        raise ValueError("The examples hold nothing that resembles personal data.")
    features = _to_feature_matrix(
        [extract_features(examples[index][0], span) for index, span in candidates]
    )
    labels = np.array([span in examples[index][1] for index, span in candidates])
    held_out = np.array([index % 4 == 3 for index, _ in candidates])
    kinds = np.array([span.kind for _, span in candidates])

    forest = fit_forest(features[~held_out], labels[~held_out])
    detector = PiiDetector(
        forest,
        fit_calibration(forest.margins(features[held_out]), labels[held_out]),
        {},
    )
    for kind in KINDS:
        mask = held_out & (kinds == kind)
        probabilities = detector.probabilities(features[mask])
        order = np.argsort(-probabilities, kind="stable")
        meets_precision = np.cumsum(labels[mask][order]) >= precision * np.arange(
            1, len(order) + 1
        )
        detector.thresholds[kind] = max(
            0.5, float(probabilities[order][meets_precision].min(initial=1.0))
        )
    return detector


def find_personal_data(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Return ``doc_id`` and PII ``spans`` (``kind``, ``start``, ``end``, ``certain``, ``probability``) for each row.

    Offsets are in code points, end exclusive. Rule-based (``certain``) spans of different kinds may overlap. Overlaps
    between model candidates are resolved by highest probability, then longest span, then earliest start.

    Null or empty texts have no spans. Texts are scanned in full in linear time, without a shuffle. Rows are processed
    independently, even with null or duplicate ids. Other columns are ignored, and empty input gives empty output.
    """
    schema = "spans ARRAY<STRUCT<kind STRING, start INT, end INT, certain BOOLEAN, probability DOUBLE>>"
    return map_texts(
        select_texts(documents), lambda texts: zip(detector.find(texts)), schema
    )


def redact_personal_data(documents: DataFrame, detector: PiiDetector) -> DataFrame:
    """Replace each PII span in ``text`` with a tag such as ``[EMAIL]``, preserving all rows, columns and null texts."""

    def redact(texts: list[str]) -> Iterator[tuple]:
        return (
            (_redact_text(text, findings) if findings else None,)
            for text, findings in zip(texts, detector.find(texts))
        )

    redacted_df = map_texts(
        documents.select(struct("*").alias("row"), sanitize_text().alias("text")),
        redact,
        "changed STRING",
    )
    return redacted_df.select(
        col("row").withField("text", coalesce("changed", "row.text")).alias("row")
    ).select("row.*")


def _to_feature_matrix(feature_vectors: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(feature_vectors), np.uint8).reshape(
        len(feature_vectors), -1
    )


def _select_findings(text: str, accepted: list[PiiFinding]) -> list[PiiFinding]:
    findings = [PiiFinding(*span, True, 1.0) for span in find_rule_based_spans(text)]
    if accepted:
        rule_mask, model_mask = np.zeros((2, len(text)), bool)
        for finding in findings:
            rule_mask[finding.start : finding.end] = True
        for finding in sorted(
            accepted, key=lambda f: (-f.probability, f.start - f.end, f.start)
        ):
            span_slice = slice(finding.start, finding.end)
            if not model_mask[span_slice].any():
                model_mask[span_slice] = True
                if not rule_mask[span_slice].all():
                    findings.append(finding)
    return sorted(
        findings,
        key=lambda finding: (KINDS.index(finding.kind), finding.start, finding.end),
    )


def _redact_text(text: str, findings: list[PiiFinding]) -> str:
    """Replace findings with tags. Overlapping findings are merged and use the first one's tag."""
    parts, cursor = [], 0
    for finding in sorted(findings, key=lambda finding: (finding.start, -finding.end)):
        if finding.start >= cursor:
            parts += [text[cursor : finding.start], f"[{finding.kind.upper()}]"]
        cursor = max(cursor, finding.end)
    return "".join([*parts, text[cursor:]])
