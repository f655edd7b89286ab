"""Byte-pair encoding and decoding, each in a single pass with no shuffle.

Token ids are serialized as little-endian uint32 binary, the format that training data loaders memory-map.
"""

import struct
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit

from skyledger.llm.batches import map_texts
from skyledger.llm.columns import doc_id, select_texts
from skyledger.llm.vocabulary import (
    CHAR_TO_BYTE,
    CHUNK,
    BoundedCache,
    Vocabulary,
    broadcast_tokenizer,
)

ID_TYPE = np.dtype("<u4")
_REMOVED_ID = -1


def encode_documents(
    documents: DataFrame, tokenizer_path: str, also_decode: bool = False
) -> DataFrame:
    """Tokenize each full text. Return ``doc_id``, ``n_tokens`` and ``ids``, plus ``decoded`` if ``also_decode`` is set.

    No special tokens are added, but any that appear literally in a text map to their ids. Null and empty texts have no
    tokens. Rows are encoded independently, even with null or duplicate ids. An n-byte word takes O(n log n) for any n.
    Other columns are ignored, and empty input produces empty output.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def encode_batch(texts: list[str]) -> Iterator[tuple]:
        codec = codec_of(definition.value)
        for ids in map(codec.encode, texts):
            yield len(ids) // ID_TYPE.itemsize, ids, (
                codec.decode(ids) if also_decode else None
            )

    encoded = map_texts(
        select_texts(documents),
        encode_batch,
        "n_tokens BIGINT, ids BINARY, decoded STRING",
    )
    return encoded if also_decode else encoded.drop("decoded")


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``ids`` and return ``doc_id`` and ``decoded``. Nulls are treated as empty and unknown ids are skipped."""
    definition = broadcast_tokenizer(encoded.sparkSession, tokenizer_path)

    def decode_batch(batch: list[bytes]) -> Iterator[tuple]:
        return zip(map(codec_of(definition.value).decode, batch))

    return map_texts(
        encoded.select(doc_id(), coalesce("ids", lit(b"")).alias("text")),
        decode_batch,
        "decoded STRING",
    )


class BpeMerger:
    """Applies a ranked list of merges, each (left id, right id, merged id), to the symbols of one word."""

    def __init__(self, merges: list[tuple[int, int, int]]):
        self._merges = merges
        self._rank_of = {
            (left, right): rank for rank, (left, right, _) in enumerate(merges)
        }.get

    def __call__(self, symbols: list[int]) -> list[int]:
        """Repeatedly merge the adjacent pair with the lowest rank, breaking ties by leftmost position.

        The symbols form a circular doubly linked list with a sentinel that never merges. The heap uses lazy deletion:
        entries invalidated by a merge stay in place and are skipped when popped.
        """
        merges = self._merges
        get_rank = self._rank_of
        count = len(symbols)
        heap = [
            (rank, pos)
            for pos, rank in enumerate(map(get_rank, pairwise(symbols)))
            if rank is not None
        ]
        heapify(heap)
        symbols = [*symbols, _REMOVED_ID]
        prev_links = [count, *range(count)]
        next_links = [*range(1, count + 1), 0]
        while heap:
            rank, pos = heappop(heap)
            left, right, merged = merges[rank]
            right_pos = next_links[pos]
            if symbols[pos] != left or symbols[right_pos] != right:
                continue
            symbols[pos], symbols[right_pos] = merged, _REMOVED_ID
            prev_pos = prev_links[pos]
            next_pos = next_links[right_pos]
            next_links[pos], prev_links[next_pos] = next_pos, pos
            if (rank := get_rank((symbols[prev_pos], merged))) is not None:
                heappush(heap, (rank, prev_pos))
            if (rank := get_rank((merged, symbols[next_pos]))) is not None:
                heappush(heap, (rank, pos))
        return [symbol for symbol in symbols if symbol != _REMOVED_ID]


class Codec:
    """Encodes and decodes individual texts, caching the encodings of common words."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._merge = BpeMerger(vocabulary.merges)
        self._chunks = BoundedCache(self._encode_chunk)
        token_to_id = vocabulary.ids | vocabulary.special_ids
        self._strings = np.full(max(token_to_id.values()) + 1, "", object)
        self._strings[list(token_to_id.values())] = list(token_to_id)
        self._to_bytes = str.maketrans(CHAR_TO_BYTE)

    def encode(self, text: str) -> bytes:
        parts = []
        for plain_text, special_token in self._vocabulary.segments(text):
            parts += map(self._chunks.__getitem__, CHUNK.findall(plain_text))
            if special_token:
                parts.append(
                    struct.pack("<I", self._vocabulary.special_ids[special_token])
                )
        return b"".join(parts)

    def decode(self, ids: bytes) -> str:
        """Decode ids to text, at the byte level if the tokenizer has a decoder, else by joining tokens with spaces."""
        token_ids = np.frombuffer(ids, ID_TYPE)
        tokens = self._strings[token_ids[token_ids < len(self._strings)]].tolist()
        if self._vocabulary.decoder is None:
            return " ".join(tokens)
        return (
            "".join(tokens)
            .translate(self._to_bytes)
            .encode("latin-1", "replace")
            .decode(errors="replace")
        )

    def _encode_chunk(self, chunk: str) -> bytes:
        ids, get_id = [], self._vocabulary.ids.__getitem__
        for word in self._vocabulary.words(chunk):
            ids += self._merge(
                [*map(get_id, word[:-1]), get_id(word[-1] + self._vocabulary.word_end)]
            )
        return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=1)
def codec_of(definition: str) -> Codec:
    """Return one shared codec per Python worker, so its cache is reused across tasks."""
    return Codec(Vocabulary(definition))
