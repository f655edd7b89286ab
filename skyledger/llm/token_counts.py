"""Exact token counts for every prefix of a text, computed by dynamic programming.

Truncating a token list does not give the token count of the truncated text: the last word is encoded differently, and a
longer prefix can even have fewer tokens. However, dropping the last token of a BPE encoding gives the encoding of the
remaining text, so

    count[i] = count[i - len(last[i])] + 1

where ``last[i]`` is the unique token ending at i that BPE keeps intact when it follows ``last[i - len(last[i])]``. See
van Antwerpen and Neubeck, "So many tokens, so little time" (2024).
"""

from array import array
from collections.abc import Iterator
from functools import lru_cache
from operator import sub

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_max, transform, when

from skyledger.llm.batches import map_texts
from skyledger.llm.bpe import BpeMerger
from skyledger.llm.columns import select_texts
from skyledger.llm.vocabulary import (
    CHAR_TO_BYTE,
    CHUNK,
    LEADING_SPACE,
    BoundedCache,
    Vocabulary,
    broadcast_tokenizer,
)

# Contractions whose two-character prefix is pre-tokenized as two words.
_LONG_CONTRACTIONS = ("'re", "'ve", "'ll")
_CONTINUATION_BYTE_CHARS = frozenset(
    char for char, byte in CHAR_TO_BYTE.items() if 0x80 <= byte < 0xC0
)
_DELTA_TYPECODE = "h"


def count_tokens(documents: DataFrame, tokenizer_path: str, limit: int) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, ``n_tokens``, ``over_limit`` and the truncation point for each row.

    ``fitting_chars`` is the length of the longest prefix that encodes to at most ``limit`` tokens on its own, and
    ``fitting_tokens`` is its token count. The counts use the same table and rules as ``build_prefix_tables``.
    """
    if limit < 0:
        raise ValueError("The limit must not be negative.")
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def count_batch(texts: list[str]) -> Iterator[tuple]:
        for text, counts in zip(
            texts, map(_get_prefix_counter(definition.value), texts)
        ):
            prefix_length = np.flatnonzero(counts <= limit)[-1]
            yield len(text.encode()), counts[-1], counts[
                -1
            ] > limit, prefix_length, counts[prefix_length]

    schema = "n_bytes BIGINT, n_tokens BIGINT, over_limit BOOLEAN, fitting_chars BIGINT, fitting_tokens BIGINT"
    return map_texts(select_texts(documents), count_batch, schema)


def build_prefix_tables(documents: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and ``prefix_tokens``, where element i (0-based) is the token count of the first i characters.

    The stored result can be queried in plain SQL. A complete special token counts as one token. Null and empty texts
    give ``[0]``. Each row is processed independently, even with a null or duplicate id, in linear time and without a
    shuffle. Other columns are ignored, and empty input gives empty output.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def count_prefixes(texts: list[str]) -> Iterator[tuple]:
        return zip(map(_get_prefix_counter(definition.value), texts))

    return map_texts(
        select_texts(documents), count_prefixes, "prefix_tokens ARRAY<INT>"
    )


def longest_prefix_within(prefix_tokens: Column | str, budget: Column | int) -> Column:
    """Return how many characters fit a token budget, which may vary by row. Null if the budget is null or negative."""
    return array_max(
        transform(
            prefix_tokens, lambda n_tokens, n_chars: when(n_tokens <= budget, n_chars)
        )
    )


class PrefixCounter:
    """Computes the prefix token counts of a text, caching each chunk's counts as per-character deltas."""

    def __init__(self, vocabulary: Vocabulary):
        if not vocabulary.is_plain:
            raise ValueError(
                "Prefix counts need a plain byte-level tokenizer, without normalizer or word ends."
            )
        self._vocabulary = vocabulary
        self._merge = BpeMerger(vocabulary.merges)
        self._tokens = ahocorasick.Automaton()
        for token in vocabulary.ids:
            self._tokens.add_word(token, token)
        self._tokens.make_automaton()
        self._chunks, self._stay_apart = BoundedCache(self._chunk_steps), BoundedCache(
            self._encode_as_themselves
        )

    def __call__(self, text: str) -> np.ndarray:
        deltas = array(_DELTA_TYPECODE, [0])
        for ordinary, special in self._vocabulary.segments(text):
            special_start = len(deltas) + len(ordinary)
            # An incomplete special token is encoded as ordinary text.
            deltas.frombytes(
                b"".join(
                    map(
                        self._chunks.__getitem__, CHUNK.findall(ordinary + special[:-1])
                    )
                )
            )
            if special:
                deltas.append(1 - sum(deltas[special_start:]))
        return np.cumsum(deltas, dtype=np.int32)

    def _chunk_steps(self, chunk: str) -> bytes:
        word_deltas = b"".join(map(self._word_steps, self._vocabulary.words(chunk)))
        n_spaces = LEADING_SPACE.match(chunk).end()
        if not 1 < n_spaces < len(chunk):
            return word_deltas
        # The last whitespace character attaches to the next word, except in the prefix that ends before that word.
        deltas = array(_DELTA_TYPECODE, word_deltas)
        correction = sum(array(_DELTA_TYPECODE, self._chunks[chunk[:n_spaces]])) - sum(
            deltas[:n_spaces]
        )
        deltas[n_spaces - 1] += correction
        deltas[n_spaces] -= correction
        return deltas.tobytes()

    def _word_steps(self, word: str) -> bytes:
        last, counts, is_compatible, resolved_end = [""], [0], self._stay_apart, -1
        for end, token in self._tokens.iter(word):
            if end > resolved_end and is_compatible[last[-len(token)], token]:
                counts.append(counts[-len(token)] + 1)
                last.append(token)
                resolved_end = end
        if word in _LONG_CONTRACTIONS:
            counts[2] = 2
        if not _CONTINUATION_BYTE_CHARS.isdisjoint(word):
            counts = [
                count
                for count, next_char in zip(counts, word + " ")
                if next_char not in _CONTINUATION_BYTE_CHARS
            ]
        return array(_DELTA_TYPECODE, map(sub, counts[1:], counts)).tobytes()

    def _encode_as_themselves(self, tokens: tuple[str, str]) -> bool:
        ids = self._vocabulary.ids
        return self._merge([ids[char] for char in "".join(tokens)]) == [
            ids[token] for token in tokens if token
        ]


@lru_cache(maxsize=1)
def _get_prefix_counter(definition: str) -> PrefixCounter:
    """Return one shared counter per Python worker, so that its caches are reused across tasks."""
    return PrefixCounter(Vocabulary(definition))
