"""Document toxicity scoring based on the clauses matched by a weighted grammar.

A clause's score is the sum of its term weights, each multiplied by the grammar's context weight. A document's log-odds
are the bias plus its clause scores, minus a length penalty. Training on labels learns additional abusive words and
stems, in any language, along with their weights.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import pairwise
from math import log
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    col,
    concat,
    desc,
    explode,
    left,
    length,
    lit,
    lower,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import map_texts
from skyledger.llm.boosting import sigmoid
from skyledger.llm.columns import doc_id, select_texts, sanitize_text
from skyledger.llm.samples import sample_by_hash
from skyledger.llm.toxicity_grammar import (
    COMMON_ABUSIVE_TERMS,
    SYMBOL_BY_WORD,
    THREAT_TERM,
    WORD_PATTERN,
    Matcher,
)
from skyledger.sources.scratch import materialize

STEM_LENGTHS = range(4, 9)
# A candidate term must occur in at least MIN_SUPPORT toxic examples, at MIN_LIFT or more times its rate in clean ones.
MIN_SUPPORT, MIN_LIFT = 3, 6
# SPARSITY is the L1 penalty on new terms' weights; STIFFNESS / 2 is the L2 penalty on changes from the initial weights.
SPARSITY, STIFFNESS = 0.6, 0.1
SWEEPS = 40
_LENGTH_UNIT = 10_000


class ToxicityModel(NamedTuple):
    """Parameters in log-odds: term weights, the bias (an empty text), and the length penalty per 10,000 characters."""

    weights: dict[str, float]
    bias: float
    allowance: float


# A single abusive word scores below 0.3. Two of them, one targeting a person, or a threat score above it.
DEFAULT_MODEL = ToxicityModel(
    dict.fromkeys(COMMON_ABUSIVE_TERMS, 1.8) | {THREAT_TERM: 6.0},
    bias=-3.0,
    allowance=0.0,
)


def score_toxicity(
    documents: DataFrame, model: ToxicityModel = DEFAULT_MODEL
) -> DataFrame:
    """Return ``doc_id``, a ``score`` from 0 to 1, the matched clause count and the ``worst_clause`` for each row.

    The score depends only on the text, which is scanned in full in linear time and without a shuffle. A null or empty
    text is scored on the bias alone and has no clause. Ties for the worst clause go to the first. Each row is scored
    independently, even with a null or duplicate id. Other columns are ignored, and empty input gives empty output.
    """
    return _score_texts(select_texts(documents), model)


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, keeping all their columns."""
    df = documents.select(struct("*").alias("row"), sanitize_text().alias("text"))
    return _score_texts(df, model).filter(col("score") < threshold).select("row.*")


def fit_toxicity_model(
    documents: DataFrame,
    labels: DataFrame,
    examples_per_class: int = 10_000,
    max_terms: int = 3_000,
) -> ToxicityModel:
    """Learn terms and weights from the documents labelled 0 or 1 in ``labels`` (``doc_id``, ``toxic``).

    At most ``examples_per_class`` documents are sampled per class, then deduplicated by text. Spark selects and matches
    the top ``max_terms`` candidate terms; only the matches are collected. Other label values are ignored, and a
    document with both labels counts as toxic. Returns ``DEFAULT_MODEL`` unless both classes are present.
    """
    labels = labels.select(doc_id(), col("toxic").cast("int")).filter(
        "toxic IN (0, 1) AND doc_id IS NOT NULL"
    )
    labels = materialize(
        labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic")), "labels"
    )
    label_counts = Counter(dict(labels.groupBy("toxic").count().collect()))
    clean, toxic = (
        sample_by_hash(
            labels.filter(f"toxic = {label}"), examples_per_class, label_counts[label]
        )
        for label in (0, 1)
    )
    examples = select_texts(documents).join(
        broadcast(clean.unionByName(toxic)), "doc_id"
    )
    examples = examples.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    examples = materialize(
        examples.groupBy("text").agg(F.max("toxic").alias("toxic")), "examples"
    )

    class_sizes = dict(examples.groupBy("toxic").count().collect())
    if len(class_sizes) < 2:
        return DEFAULT_MODEL
    terms = list(
        DEFAULT_MODEL.weights
        | dict.fromkeys(_select_candidate_terms(examples, class_sizes, max_terms))
    )
    *weights, length_penalty, bias = _fit_weights(examples, terms).tolist()

    # Correct the bias for the base rate shift introduced by stratified sampling.
    bias += log(
        min(1, examples_per_class / label_counts[0])
        / min(1, examples_per_class / label_counts[1])
    )
    return ToxicityModel(
        {term: weight for term, weight in zip(terms, weights) if weight > 0},
        bias,
        length_penalty,
    )


def _score_texts(df: DataFrame, model: ToxicityModel) -> DataFrame:
    def score_batch(texts: list[str]) -> Iterator[tuple]:
        matcher = Matcher(model.weights)
        for text in texts:
            clauses = list(matcher.clauses(text))
            scores = [
                sum(
                    model.weights[term] * context_weight
                    for term, context_weight in clause.matches
                )
                for clause in clauses
            ]
            log_odds = (
                model.bias + sum(scores) - model.allowance * len(text) / _LENGTH_UNIT
            )
            yield sigmoid(log_odds), len(clauses), (
                clauses[np.argmax(scores)].text if clauses else None
            )

    return map_texts(
        df, score_batch, "score DOUBLE, n_clauses BIGINT, worst_clause STRING"
    )


def _select_candidate_terms(
    examples: DataFrame, class_sizes: dict[int, int], limit: int
) -> list[str]:
    """Return the words and stems that are most over-represented in toxic examples."""
    words = array_distinct(
        regexp_extract_all(lower("text"), lit(f"(?U){WORD_PATTERN}"), 0)
    )
    count_aggs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    occurrences = examples.select(
        explode(words).alias("word"), "toxic", (1 - col("toxic")).alias("clean")
    )
    word_counts = (
        occurrences.groupBy("word")
        .agg(*count_aggs)
        .filter(~col("word").isin(list(SYMBOL_BY_WORD)))
    )

    stems = [
        when(length("word") >= n, concat(left("word", lit(n)), lit("*")))
        for n in STEM_LENGTHS
    ]
    term_counts = (
        word_counts.withColumn("term", explode(array("word", *stems)))
        .dropna()
        .groupBy("term")
        .agg(*count_aggs)
    )
    lift = col("toxic") / class_sizes[1] / ((col("clean") + 1) / class_sizes[0])
    candidates = term_counts.filter(
        (col("toxic") >= MIN_SUPPORT) & (lift >= MIN_LIFT) & (length("term") <= 64)
    )
    return [
        row.term
        for row in candidates.orderBy(desc(col("toxic") * F.log(lift)), "term").take(
            limit
        )
    ]


def _fit_weights(examples: DataFrame, terms: list[str]) -> np.ndarray:
    """Fit a logistic regression on grammar matches by coordinate descent; return term weights, length penalty and bias.

    The L1 penalty on new terms lets abusive terms explain away words that merely co-occur with them.
    """
    term_to_idx = {term: idx for idx, term in enumerate(terms)}
    length_idx, bias_idx = len(terms), len(terms) + 1

    def extract_features(texts: list[str]) -> Iterator[tuple]:
        matcher = Matcher(terms)
        for text in texts:
            values = Counter({length_idx: -len(text) / _LENGTH_UNIT, bias_idx: 1.0})
            for clause in matcher.clauses(text):
                for term, context_weight in clause.matches:
                    values[term_to_idx[term]] += context_weight
            yield list(values), list(values.values())

    keyed = examples.withColumn("order", xxhash64("text"))
    table = (
        map_texts(keyed, extract_features, "feature ARRAY<INT>, value ARRAY<FLOAT>")
        .toArrow()
        .sort_by("order")
    )
    feature, value = (table[name].combine_chunks() for name in ("feature", "value"))
    feature_order = np.argsort(feature.flatten().to_numpy(), kind="stable")
    rows = feature.value_parent_indices().to_numpy()[feature_order]
    values = value.flatten().to_numpy()[feature_order]
    bounds = np.searchsorted(
        feature.flatten().to_numpy()[feature_order], np.arange(bias_idx + 2)
    )
    columns = [
        (idx, rows[a:b], values[a:b])
        for idx, (a, b) in enumerate(pairwise(bounds))
        if a < b
    ]

    initial_weights = np.array(
        [
            *(DEFAULT_MODEL.weights.get(term, 0.0) for term in terms),
            DEFAULT_MODEL.allowance,
            DEFAULT_MODEL.bias,
        ]
    )
    weights = initial_weights.copy()
    labels = table["toxic"].to_numpy()
    log_odds = np.zeros(len(table))
    for idx, row_idx, x in columns:
        log_odds[row_idx] += weights[idx] * x
    for _ in range(SWEEPS):
        for idx, row_idx, x in columns:
            p = sigmoid(log_odds[row_idx])
            is_new = len(DEFAULT_MODEL.weights) <= idx < length_idx
            gradient = (
                (p - labels[row_idx]) @ x
                + STIFFNESS * (weights[idx] - initial_weights[idx])
                + SPARSITY * is_new
            )
            step = min(
                1.0, max(-1.0, -gradient / ((p * (1 - p)) @ (x * x) + STIFFNESS))
            )
            step = step if idx == bias_idx else max(step, -weights[idx])
            weights[idx] += step
            log_odds[row_idx] += step * x
    return weights
