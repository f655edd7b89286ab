"""A hashed byte n-gram model of per-language text likelihoods, trained on a full labelled corpus."""

from collections import defaultdict
from collections.abc import Iterator
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, lower, nullif, regexp_extract

from skyledger.llm.batches import map_batches, slice_text_batches
from skyledger.llm.columns import sanitize_text

UNDETERMINED = "und"
MAX_LANGUAGES = 256
FEATURE_BITS = 16
PHRASE_GRAMS, FOREIGN_SHARE = 32, 0.1

_NGRAM_DTYPE = np.dtype("<u4")
_PADDING = b" " * (_NGRAM_DTYPE.itemsize - 1)
_BLANK_NGRAM = 0x20202020
_LETTERS_ONLY = bytes(
    byte if byte >= 0x80 or chr(byte) in ascii_lowercase else 0x20
    for byte in range(256)
)


class LanguageModel(NamedTuple):
    """Log probabilities by feature (rows) and language (columns). The matrix is at most 64 MB."""

    languages: list[str]
    log_probabilities: np.ndarray

    def likelihoods(self, text: str) -> np.ndarray | None:
        """Return the full text's likelihood per language, normalized to sum to 1, or None if it has no letters.

        Each phrase is mixed with a uniform distribution because it may be in another language, e.g. a quotation or an
        advertisement. This limits its influence, so other signals can still outweigh a short or mixed-language text.
        """
        features = _hash_ngrams(text)
        if not len(features):
            return None
        log_probs = self.log_probabilities.take(features, axis=0)
        # N-grams overlap, so divide by their width to count each byte only once.
        phrase_probs = _softmax(
            np.add.reduceat(log_probs, np.arange(0, len(log_probs), PHRASE_GRAMS))
            / _NGRAM_DTYPE.itemsize
        )
        smoothed_probs = (1 - FOREIGN_SHARE) * phrase_probs + FOREIGN_SHARE / len(
            self.languages
        )
        return _softmax(np.log(smoothed_probs).sum(axis=0, dtype=float))


def language_code(tag: Column | str) -> Column:
    """Extract the lowercase language code from a tag such as ``de-AT``, or null if there is none."""
    return nullif(regexp_extract(lower(tag), r"^\s*([a-z]{2,3})(?![a-z])", 1), lit(""))


def fit_language_model(documents: DataFrame) -> LanguageModel:
    """Fit a model by counting ``text`` n-grams per ``lang``. With no labelled text, the only language is ``und``."""
    labelled = documents.select(
        language_code("lang").alias("lang"), sanitize_text().alias("text")
    ).dropna()
    languages = sorted(
        row.lang for row in labelled.select("lang").distinct().take(MAX_LANGUAGES + 1)
    )
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(f"A model holds at most {MAX_LANGUAGES} languages.")
    partial_counts = map_batches(
        labelled, _count_features, "lang STRING, feature BIGINT, count BIGINT"
    )
    totals = (
        partial_counts.groupBy("lang", "feature")
        .agg(F.sum("count").alias("count"))
        .toArrow()
    )

    languages = languages or [UNDETERMINED]
    counts = np.full((1 << FEATURE_BITS, len(languages)), 0.5)
    language_indices = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
    counts[totals["feature"].to_numpy(), language_indices] += totals["count"].to_numpy()
    return LanguageModel(
        languages, np.log(counts / counts.sum(axis=0)).astype(np.float32)
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    weights = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return weights / weights.sum(axis=-1, keepdims=True)


def _hash_ngrams(text: str) -> np.ndarray:
    letters = _PADDING + text.lower().encode().translate(_LETTERS_ONLY) + _PADDING
    ngrams = np.ndarray(
        len(letters) - len(_PADDING), _NGRAM_DTYPE, letters, strides=(1,)
    ).copy()
    return ngrams[ngrams != _BLANK_NGRAM] * 0x9E3779B1 >> 32 - FEATURE_BITS


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts_by_language = defaultdict(lambda: np.zeros(1 << FEATURE_BITS, np.int64))
    for batch in slice_text_batches(batches):
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            np.add.at(counts_by_language[language], _hash_ngrams(text), 1)
    for language, counts in counts_by_language.items():
        features = np.flatnonzero(counts)
        yield pa.record_batch(
            {
                "lang": pa.repeat(language, len(features)),
                "feature": features,
                "count": counts[features],
            }
        )
