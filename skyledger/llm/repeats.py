"""Exact substring deduplication across documents, using a sharded suffix array.

Documents are hash-partitioned into *chunks* once and not reshuffled. Each chunk then sends the *shards* two requests:

1. The corpus-wide frequency of each anchor's key. This costs five bytes per anchor, and most keys are unique.
2. For non-unique keys, the repeat groups of each stretch (the bytes around an anchor). The shard sorts the suffixes it
   receives and scans their LCP interval tree. It compares actual bytes, so a hash collision in step 1 costs time but
   cannot change the result.

Each chunk deduplicates its stretches first, so even a passage in a third of all documents is sent once per chunk. To
limit skew, a hot key with many different contexts, such as the end of a common line, is split into single windows,
which are partitioned by a hash of all their bytes. In both cases every occurrence of a window reaches the same shard.
"""

from collections.abc import Callable
from itertools import pairwise
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, xxhash64
from xxhash import xxh3_64_intdigest

from skyledger.llm.anchors import SampledText, AnchorSampling, Stretches
from skyledger.llm.batches import configure_workers, find_run_boundaries
from skyledger.llm.columns import select_text_bytes
from skyledger.llm.parcels import RecordCodec, equi_join_indices
from skyledger.llm.passages import merge_pieces_into_passages
from skyledger.llm.suffix_array import find_maximal_repeats
from skyledger.operators.salted_join import get_shuffle_partitions

_UNIQUE, _REPEATED, _CROWDED = range(3)
_MAX_DOC_ID = np.iinfo(np.int64).max

_KEY_CODEC = RecordCodec(key="u4", count="u1")
_FREQUENCY_CODEC = RecordCodec(frequency="u1")
_GROUP_CODEC = RecordCodec(
    entry="u4", left="u1", right="u1", first_doc_id="i8", occurrences="i8"
)


class _ShuffleLayout(NamedTuple):
    sampling: AnchorSampling
    shards: int
    crowd: int

    @property
    def entries(self) -> RecordCodec:
        return RecordCodec(
            suffix=self.sampling.entry_bytes, first_doc_id="i8", count="u4"
        )


def remove_repeats(
    documents: DataFrame,
    min_length: int = 50,
    chunk_bytes: int = 6 << 20,
    crowd: int = 20_000,
) -> DataFrame:
    """Remove every byte covered by a ``min_length``-byte substring that also occurs in a document with a smaller id.

    Returns, for each row, ``doc_id``, ``n_bytes``, the maximal removed ``spans`` (``start``, ``end``; byte offsets, end
    exclusive) and the ``kept`` bytes, which may contain partial characters. Substrings are matched against the original
    input and never cross document boundaries. ``chunk_bytes`` and ``crowd`` (the occurrence count at which a hot key is
    split) control task size and do not change the result.

    Null texts are treated as empty. Texts shorter than ``min_length`` are unchanged, and there is no maximum length.
    Null ids sort last. Repeats within one text, or between rows with the same id, do not cause removal. Other columns
    are ignored, and empty input gives empty output.
    """
    schema = "doc_id BIGINT, n_bytes BIGINT, spans ARRAY<STRUCT<start BIGINT, end BIGINT>>, kept BINARY"
    return _search_repeats(
        documents, AnchorSampling(min_length), chunk_bytes, crowd, _Chunk.cut, schema
    )


def find_repeats(
    documents: DataFrame,
    min_length: int = 50,
    chunk_bytes: int = 6 << 20,
    crowd: int = 20_000,
) -> DataFrame:
    """Return each repeat group occurrence as ``passage``, ``occurrences``, ``first_doc_id``, ``doc_id``, ``start``.

    A group is a substring of at least ``min_length`` bytes with all its occurrences, including those within one text.
    It has no length limit and ends only where the occurrences diverge or where it reaches a more frequent passage,
    which forms its own group. See ``remove_repeats`` for edge cases; rows with duplicate ids are counted separately.
    """
    schema = "piece BINARY, occurrences BIGINT, first_doc_id BIGINT, doc_id BIGINT, holder BIGINT, start BIGINT"
    pieces = _search_repeats(
        documents,
        AnchorSampling(min_length),
        chunk_bytes,
        crowd,
        _Chunk.list_occurrences,
        schema,
    )
    return merge_pieces_into_passages(pieces).select(
        "passage", "occurrences", "first_doc_id", "doc_id", "start"
    )


def _search_repeats(
    documents: DataFrame,
    sampling: AnchorSampling,
    chunk_bytes: int,
    crowd: int,
    finalize: Callable,
    schema: str,
) -> DataFrame:
    configure_workers(documents.sparkSession)
    texts = select_text_bytes(documents)
    total_bytes = texts.agg(F.sum(length("text") + sampling.window)).first()[0] or 1
    layout = _ShuffleLayout(sampling, ceil(total_bytes / chunk_bytes), crowd)

    def group_by_address(df: DataFrame):
        # Each address takes far more compute than its size suggests, so AQE must not coalesce the partitions.
        return df.repartition(get_shuffle_partitions(df), "address").groupBy("address")

    def make_chunk_udf(method: Callable) -> Callable:
        return lambda table, responses: method(_Chunk(table, layout), responses)

    # All three passes over the chunks reuse the same shuffle files.
    address = pmod(xxhash64("doc_id", "text"), lit(layout.shards)).cast("int")
    chunks = group_by_address(texts.withColumn("address", address))
    keys = chunks.applyInArrow(
        lambda table: _Chunk(table, layout).ask_frequencies(), _KEY_CODEC.schema
    )
    frequencies = group_by_address(keys).applyInArrow(
        lambda table: _count_keys(table, layout), _FREQUENCY_CODEC.schema
    )
    entries = chunks.cogroup(group_by_address(frequencies)).applyInArrow(
        make_chunk_udf(_Chunk.ask_groups), layout.entries.schema
    )
    groups = group_by_address(entries).applyInArrow(
        lambda table: _scan_shard(table, layout), _GROUP_CODEC.schema
    )
    responses = frequencies.unionByName(groups, allowMissingColumns=True)
    return chunks.cogroup(group_by_address(responses)).applyInArrow(
        make_chunk_udf(finalize), schema
    )


def _count_keys(table: pa.Table, layout: _ShuffleLayout) -> pa.Table:
    requests = _KEY_CODEC.unpack(table)
    _, key_idx = np.unique(requests["key"], return_inverse=True)
    frequency_class = np.digitize(
        np.bincount(key_idx, requests["count"]), [2, max(2, layout.crowd)]
    )
    return _FREQUENCY_CODEC.pack(
        _address(table), requests["sender"], {"frequency": frequency_class[key_idx]}
    )


def _scan_shard(table: pa.Table, layout: _ShuffleLayout) -> pa.Table:
    """Find the repeat groups each entry belongs to and return them to the requesting chunk."""
    requests = layout.entries.unpack(table)
    suffixes, suffix_idx = np.unique(requests["suffix"], return_inverse=True)
    first_doc_id, count = _aggregate_groups(
        suffix_idx, len(suffixes), requests["first_doc_id"], requests["count"]
    )
    left, right, size, members = find_maximal_repeats(suffixes, layout.sampling)

    group_idx = np.repeat(np.arange(len(size)), size)
    first_doc_id, count = _aggregate_groups(
        group_idx, len(size), first_doc_id[members], count[members]
    )
    is_repeated = count[group_idx] > 1
    member_idx, entry_idx = equi_join_indices(members[is_repeated], suffix_idx)
    group_fields = {
        "left": left,
        "right": right,
        "first_doc_id": first_doc_id,
        "occurrences": count,
    }
    responses = {
        name: values[group_idx[is_repeated][member_idx]]
        for name, values in group_fields.items()
    }
    return _GROUP_CODEC.pack(
        _address(table),
        requests["sender"][entry_idx],
        responses | {"entry": requests["place"][entry_idx]},
    )


class _ChunkRequests(NamedTuple):
    """A chunk's entries in send order, with the indices that map them back to its stretches."""

    addresses: np.ndarray
    entries: dict[str, np.ndarray]
    entry_of_part: np.ndarray
    kind_of_part: np.ndarray
    kind_of_stretch: np.ndarray
    anchors: np.ndarray


class _Chunk:
    """The documents at one address. Every pass rebuilds the same requests, so responses can refer to them by index."""

    def __init__(self, table: pa.Table, layout: _ShuffleLayout):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._layout = layout
        self._address = _address(table)
        self._doc_ids = table["doc_id"]
        self._order_ids = table["doc_id"].fill_null(_MAX_DOC_ID).to_numpy()
        self._text = SampledText(table["text"].to_pylist(), layout.sampling)
        # The upper 32 bits of a key determine its shard, so sorted keys are already ordered by destination.
        self._keys, self._key, self._key_counts = np.unique(
            self._text.keys(), return_inverse=True, return_counts=True
        )

    def ask_frequencies(self) -> pa.Table:
        records = {"key": self._keys, "count": np.minimum(self._key_counts, 255)}
        return _KEY_CODEC.pack(self._address, self._shard_of(self._keys), records)

    def ask_groups(self, responses: pa.Table) -> pa.Table:
        requests = self._questions(responses)
        return self._layout.entries.pack(
            self._address, requests.addresses, requests.entries
        )

    def cut(self, responses: pa.Table) -> pa.Table:
        matches, doc_idx, first_doc_id, _ = self._occurrences(responses)
        anchor, left, right = matches.take(self._order_ids[doc_idx] > first_doc_id)
        coverage = np.zeros(len(self._text.bytes), np.int32)
        np.add.at(coverage, anchor - left, np.int32(1))
        np.add.at(coverage, anchor + right, np.int32(-1))
        removal_mask = np.cumsum(coverage, out=coverage) > 0

        spans, kept_bytes = [], []
        for start, end in pairwise(self._text.bounds.tolist()):
            is_removed = removal_mask[start:end]
            spans.append(
                [
                    span
                    for span in pairwise(find_run_boundaries(is_removed).tolist())
                    if is_removed[span[0]]
                ]
            )
            kept_bytes.append(self._text.bytes[start:end][~is_removed].tobytes())
        spans_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        columns = [
            self._doc_ids,
            np.diff(self._text.bounds),
            pa.array(spans, spans_type),
            pa.array(kept_bytes, pa.binary()),
        ]
        return pa.table(columns, ["doc_id", "n_bytes", "spans", "kept"])

    def list_occurrences(self, responses: pa.Table) -> pa.Table:
        (anchor, left, right), doc_idx, first_doc_id, occurrences = self._occurrences(
            responses
        )
        pieces = [
            self._text.bytes[start:end].tobytes()
            for start, end in zip(anchor - left, anchor + right)
        ]
        texts = (
            self._text.bytes[start:end] for start, end in pairwise(self._text.bounds)
        )
        doc_hashes = np.fromiter(
            map(xxh3_64_intdigest, texts, self._order_ids.view(np.uint64).tolist()),
            np.uint64,
        )
        return pa.table(
            {
                "piece": pa.array(pieces, pa.binary()),
                "occurrences": occurrences,
                "first_doc_id": pa.array(
                    first_doc_id, mask=first_doc_id == _MAX_DOC_ID
                ),
                "doc_id": self._doc_ids.take(doc_idx),
                "holder": doc_hashes.view(np.int64)[doc_idx],
                "start": anchor - left - self._text.bounds[doc_idx],
            }
        )

    def _questions(self, responses: pa.Table) -> _ChunkRequests:
        """Build group requests: one *part* per distinct stretch (*kind*), or one per window if its key is hot."""
        frequency_class = _FREQUENCY_CODEC.unpack(responses)["frequency"]
        candidate_idx = np.flatnonzero(frequency_class[self._key] != _UNIQUE)
        stretches = self._text.stretches.take(candidate_idx)
        distinct_stretches, distinct_idx = self._text.distinct(stretches)
        first_doc_id, count = _aggregate_groups(
            distinct_idx,
            len(distinct_stretches),
            self._order_ids[self._document_at(stretches.anchor)],
            1,
        )

        representative_idx = np.empty(len(distinct_stretches), np.intp)
        representative_idx[distinct_idx] = candidate_idx
        key_idx = self._key[representative_idx]
        is_hot = frequency_class[key_idx] == _CROWDED
        parts, source_idx = self._layout.sampling.single_windows(
            self._text.stretches.take(representative_idx), is_hot
        )
        suffixes, entry_idx = self._text.distinct(parts)
        first_doc_id, count = _aggregate_groups(
            entry_idx, len(suffixes), first_doc_id[source_idx], count[source_idx]
        )

        hashes = np.empty(len(suffixes), np.uint64)
        window_idx = entry_idx[is_hot[source_idx]]
        hashes[entry_idx] = self._keys[key_idx[source_idx]]
        hashes[window_idx] = np.fromiter(
            map(xxh3_64_intdigest, suffixes[window_idx].tolist()), np.uint64
        )
        addresses = self._shard_of(hashes)
        order = np.argsort(addresses, kind="stable")
        entries = {
            "suffix": suffixes[order],
            "first_doc_id": first_doc_id[order],
            "count": count[order],
        }
        return _ChunkRequests(
            addresses[order],
            entries,
            np.argsort(order)[entry_idx],
            source_idx,
            distinct_idx,
            stretches.anchor,
        )

    def _occurrences(
        self, responses: pa.Table
    ) -> tuple[Stretches, np.ndarray, np.ndarray, np.ndarray]:
        """Return this chunk's repeat occurrences, their document indices, and their groups' first doc ids and counts."""
        requests = self._questions(responses)
        groups = _GROUP_CODEC.unpack(responses)
        entry_idx = (
            np.searchsorted(requests.addresses, groups["sender"]) + groups["entry"]
        )
        group_idx, part_idx = equi_join_indices(entry_idx, requests.entry_of_part)
        match_idx, stretch_idx = equi_join_indices(
            requests.kind_of_part[part_idx], requests.kind_of_stretch
        )
        group_idx = group_idx[match_idx]
        matches = Stretches(
            requests.anchors[stretch_idx],
            groups["left"][group_idx],
            groups["right"][group_idx],
        )
        return (
            matches,
            self._document_at(matches.anchor),
            groups["first_doc_id"][group_idx],
            groups["occurrences"][group_idx],
        )

    def _document_at(self, positions: np.ndarray) -> np.ndarray:
        return np.searchsorted(self._text.bounds, positions, "right") - 1

    def _shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes >> 32) * self._layout.shards >> 32).astype(np.int32)


def _aggregate_groups(
    group_idx: np.ndarray, n_groups: int, doc_ids: np.ndarray, counts: np.ndarray | int
) -> tuple[np.ndarray, ...]:
    """Return the minimum document id and total count for each group."""
    first_doc_id = np.full(n_groups, _MAX_DOC_ID)
    total = np.zeros(n_groups, np.int64)
    np.minimum.at(first_doc_id, group_idx, doc_ids)
    np.add.at(total, group_idx, np.asarray(counts, np.int64))
    return first_doc_id, total


def _address(table: pa.Table) -> int:
    return table["address"][0].as_py()
