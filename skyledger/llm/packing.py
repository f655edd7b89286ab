"""Pack documents into fixed-capacity training sequences, minimizing padding and document splits."""

from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    when,
    xxhash64,
)

from skyledger.llm.batches import map_texts
from skyledger.llm.bpe import ID_TYPE, codec_of
from skyledger.llm.columns import select_texts
from skyledger.llm.packing_plan import PackingPattern, plan_sequences
from skyledger.llm.vocabulary import CHAR_TO_BYTE, Vocabulary, broadcast_tokenizer
from skyledger.operators.salted_join import get_shuffle_partitions
from skyledger.sources.scratch import materialize

# Pre-tokenization regex for byte-level BPE.
_WORD_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# tiktoken's regex engine overflows its stack on a run of about a million characters.
_MAX_COMPILED_CHARS = 500_000
# Shards are hash-partitioned across tasks. More shards reduce skew from common lengths but enlarge the counts table.
_SHARDS_PER_TASK = 3
_SLOT_COLUMNS = (
    "slot_length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def split_into_pieces(
    documents: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each text, append ``end_id``, and split into ``capacity``-token pieces. Only the first may be shorter.

    Returns one row per piece: ``doc_id``, ``piece`` (zero-based), ``start`` within the document, ``length`` and ``ids``
    (four little-endian bytes each). A null or empty text yields one piece with only the end token. Text length is
    unlimited. Each row is split independently, even with a null or duplicate id. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """
    definition = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(texts: list[str]) -> Iterator[tuple]:
        for ids in encode_fast(definition.value, texts):
            ids = np.append(ids, np.uint32(end_id)).astype(ID_TYPE, copy=False)
            bounds = pairwise(
                [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
            )
            yield (
                [
                    (i, start, end - start, ids[start:end].tobytes())
                    for i, (start, end) in enumerate(bounds)
                ],
            )

    schema = "pieces ARRAY<STRUCT<piece INT, start BIGINT, length BIGINT, ids BINARY>>"
    return map_texts(select_texts(documents), tokenize_and_split, schema).select(
        "doc_id", inline("pieces")
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, key_cols: Sequence[str] = ("doc_id", "piece")
) -> DataFrame:
    """Assign each row a zero-based ``sequence_id`` and a contiguous, zero-based ``offset`` according to its ``length``.

    Spark computes a length histogram of at most ``capacity`` entries, ``plan_sequences`` turns it into patterns, and
    one shuffle ranks the pieces of each length to assign them to slots. Packing is therefore global, while tasks stay
    balanced even if most pieces have the same length.

    Pieces of equal length are assigned in an order determined by ``key_cols``; duplicate rows and null keys each get
    their own slot. Raises ``ValueError`` if a length is null or not between 1 and ``capacity``. Other columns are
    preserved, except an existing ``sequence_id`` or ``offset``. Empty input returns an empty DataFrame.
    """
    pieces = materialize(pieces.drop("sequence_id", "offset"), "pieces")
    valid_length = when(col("length").between(1, capacity), col("length").cast("long"))
    sharded = pieces.select(
        valid_length.alias("length"),
        pmod(
            xxhash64(*key_cols), lit(_SHARDS_PER_TASK * get_shuffle_partitions(pieces))
        ).alias("shard"),
        struct("*").alias("row"),
    )
    histogram = dict(sharded.groupBy("length").count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length within 1 and {capacity}."
        )
    slots = _build_slots(pieces.sparkSession, plan_sequences(histogram, capacity))

    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("shard")
    ) - col("count")
    shard_offsets = (
        sharded.groupBy("length", "shard")
        .count()
        .select("length", "shard", preceding_count.alias("before"))
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy(
            *(col("row")[k] for k in key_cols)
        )
    )
    ranked = sharded.join(shard_offsets, ["length", "shard"]).withColumn(
        "rank", col("before") + rank_in_shard - 1
    )

    assigned = ranked.join(
        broadcast(slots),
        expr("length = slot_length AND rank >= first_rank AND rank < end_rank"),
    )
    return assigned.selectExpr(
        "row.*",
        "first_sequence + (rank - first_rank) DIV per_sequence AS sequence_id",
        "first_offset + (rank - first_rank) % per_sequence * length AS offset",
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per sequence: ``ids``, ``length``, ``doc_ids`` and their start ``offsets``."""
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts"),
    )
    return sequences.select(
        "sequence_id",
        aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        "length",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


def _build_slots(spark: SparkSession, patterns: list[PackingPattern]) -> DataFrame:
    """Build the slot lookup table, with one row per pattern and length.

    The table stays small: there are a few patterns per length, each with at most sqrt(2 * capacity) distinct lengths.
    """
    rows, next_rank, first_sequence = [], {}, 0
    for pieces, repeats in patterns:
        offset = 0
        for length, count in sorted(pieces.items(), reverse=True):
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + count * repeats
            rows.append(
                (length, first_rank, next_rank[length], count, first_sequence, offset)
            )
            offset += count * length
        first_sequence += repeats
    columns = np.array(rows, np.int64).reshape(-1, len(_SLOT_COLUMNS)).T
    return spark.createDataFrame(pa.table(dict(zip(_SLOT_COLUMNS, columns))))


def encode_fast(definition: str, texts: list[str]) -> Iterator[np.ndarray]:
    """Yield the same token ids as ``bpe.Codec``, using tiktoken (several times faster) where it is compatible."""
    encoding = _build_tiktoken_encoding(definition)
    for text in texts:
        if encoding and len(text) <= _MAX_COMPILED_CHARS:
            yield encoding.encode_to_numpy(text, allowed_special="all")
        else:
            yield np.frombuffer(codec_of(definition).encode(text), ID_TYPE)


@lru_cache(maxsize=1)
def _build_tiktoken_encoding(definition: str) -> tiktoken.Encoding | None:
    vocabulary = Vocabulary(definition)
    if not vocabulary.is_plain:
        return None
    merged_ids = {merged_id for _, _, merged_id in vocabulary.merges}
    ranks = {
        bytes(map(CHAR_TO_BYTE.get, token)): token_id
        for token, token_id in vocabulary.ids.items()
        if len(token) == 1 or token_id in merged_ids
    }
    return tiktoken.Encoding(
        "own",
        pat_str=_WORD_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=vocabulary.special_ids,
    )
