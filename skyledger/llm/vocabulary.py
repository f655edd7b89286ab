"""Byte-level BPE vocabularies in the JSON format of the ``tokenizers`` library."""

import json
import os
import re
from collections.abc import Callable, Sized
from itertools import pairwise
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

# Characters with the Unicode White_Space property, for use inside a regex character class.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# Letters that remain letters after normalization. Others may end in a combining mark, which would be grouped with the
# following punctuation.
_LATIN = "A-Za-zÀ-ÖØ-öø-ÿ"
LEADING_SPACE = re.compile(f"[{_SPACE}]*")
# Words never span chunk boundaries, so chunks can be encoded and cached independently.
CHUNK = re.compile(f"[{_SPACE}]*+(?:[{_LATIN}]++(?=[ .,])|[^{_SPACE}]+)|[{_SPACE}]+")

# In vocabulary strings these bytes map to themselves; the others map to U+0100, U+0101 and so on.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_UNPRINTABLE = sorted(set(range(0x100)) - set(_PRINTABLE))
CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE} | {
    chr(0x100 + i): b for i, b in enumerate(_UNPRINTABLE)
}

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer in ``directory``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast:
    """Broadcast the tokenizer JSON (a few MB regardless of corpus size), as executors may lack access to the file."""
    definition = Path(path).read_text(encoding="utf-8")
    Vocabulary(definition).require_support()
    return spark.sparkContext.broadcast(definition)


class Vocabulary:
    """A tokenizer's tokens, merges and special tokens, with its normalization and pre-tokenization rules."""

    def __init__(self, definition: str):
        self._settings = json.loads(definition)
        model = self._settings["model"]
        self.ids: dict[str, int] = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self.merges = [
            (self.ids[left], self.ids[right], self.ids[left + right])
            for left, right in pairs
        ]
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.decoder: str | None = (self._settings["decoder"] or {}).get("type")
        self.special_ids = {
            token["content"]: token["id"] for token in self._settings["added_tokens"]
        }
        longest_first = sorted(self.special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        # Character classes and case mappings differ between Unicode versions, so use the library's implementation.
        model.update(vocab={}, merges=[])
        tokenizer = Tokenizer.from_str(
            json.dumps(self._settings | {"added_tokens": []})
        )
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer

    @property
    def is_plain(self) -> bool:
        """Whether this uses the standard byte-level regex, ids in merge order, and no normalizer or word suffix."""
        pre_tokenizer = self._settings["pre_tokenizer"] or {}
        uses_standard_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        ids_in_merge_order = all(
            earlier[2] < later[2] for earlier, later in pairwise(self.merges)
        )
        return (
            uses_standard_regex
            and ids_in_merge_order
            and self._normalizer is None
            and not self.word_end
        )

    def segments(self, text: str) -> list[tuple[str, str]]:
        """Split text into (ordinary text, following special token) pairs. The last pair's special token is empty."""
        parts = [*self._special.split(text), ""]
        return list(zip(parts[::2], parts[1::2]))

    def words(self, text: str) -> list[str]:
        """Normalize and pre-tokenize ordinary text into words, represented with one character per byte."""
        normalized = (
            self._normalizer.normalize_str(text)
            if self._normalizer is not None
            else text
        )
        return [word for word, _ in self._splitter.pre_tokenize_str(normalized)]

    def require_support(self) -> None:
        """Raise ``ValueError`` if this package cannot reproduce the tokenizer's ids."""
        tokens = self._settings["added_tokens"]
        probe = "It's  1 2,\n\nor é. \n"
        unsupported = [
            option
            for option in _UNSUPPORTED_MODEL_OPTIONS
            if self._settings["model"].get(option)
        ]
        unsupported += [
            option
            for option in _UNSUPPORTED_TOKEN_OPTIONS
            if any(token[option] for token in tokens)
        ]
        if self.decoder not in (None, "ByteLevel"):
            unsupported.append(f"the decoder {self.decoder}")
        if not all(
            char in self.ids and char + self.word_end in self.ids
            for char in CHAR_TO_BYTE
        ):
            unsupported.append("bytes without a token")
        if self._splitter is None or self.words(probe) != sum(
            map(self.words, CHUNK.findall(probe)), []
        ):
            unsupported.append("words that reach across white space")
        if unsupported:
            raise ValueError(
                f"This tokenizer is not supported: {', '.join(unsupported)}."
            )


class BoundedCache(dict):
    """A bounded cache with no Python call overhead on hits.

    When full, it evicts the newest entries: in natural text, keys that first appear late tend to be rare.
    """

    MAX_KEY_LENGTH = 64

    def __init__(self, compute: Callable, capacity: int = 690_000):
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: Sized):
        value = self._compute(key)
        if len(key) <= self.MAX_KEY_LENGTH:
            if len(self) >= self._capacity:
                for _ in range(1 + self._capacity // 8):
                    self.popitem()
            self[key] = value
        return value
