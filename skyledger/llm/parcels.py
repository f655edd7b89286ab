"""Batch billions of small records into far fewer Spark rows to reduce shuffle overhead.

Each row costs tens of bytes and about a microsecond, far more than a four-byte record. All records that a task sends to
the same address are therefore packed into a single row, with one binary value per field.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from zstandard import ZstdCompressor, ZstdDecompressor

from skyledger.llm.batches import find_run_boundaries

# Spark's shuffle compression barely shrinks text. Zstandard is worth its cost once rows average this many records.
_COMPRESSION_THRESHOLD = 32


class RecordCodec:
    """Serializes and deserializes batches of records, given the NumPy dtype of each field."""

    def __init__(self, **fields: np.dtype | str):
        self._fields = {name: np.dtype(dtype) for name, dtype in fields.items()}
        self.schema = "address INT, sender INT, compressed BOOLEAN" + "".join(
            f", `{name}` BINARY" for name in fields
        )

    def pack(
        self, sender: int, addresses: np.ndarray, records: Mapping[str, np.ndarray]
    ) -> pa.Table:
        """Serialize records into one row per address, preserving their order within each row."""
        order = np.argsort(addresses, kind="stable")
        bounds = find_run_boundaries(addresses[order])
        num_rows = len(bounds) - 1
        compress = ZstdCompressor(level=3).compress
        should_compress = len(order) >= _COMPRESSION_THRESHOLD * num_rows
        columns = {
            "address": addresses[order[bounds[:-1]]].astype(np.int32),
            "sender": np.full(num_rows, sender, np.int32),
            "compressed": np.full(num_rows, should_compress),
        }
        for name, dtype in self._fields.items():
            offsets = pa.array(bounds * dtype.itemsize, pa.int32()).buffers()[1]
            data = pa.py_buffer(
                records[name][order].astype(dtype, copy=False).tobytes()
            )
            values = pa.Array.from_buffers(pa.binary(), num_rows, [None, offsets, data])
            columns[name] = (
                pa.array(map(compress, values.to_pylist()), pa.binary())
                if should_compress
                else values
            )
        return pa.table(columns)

    def unpack(self, table: pa.Table) -> dict[str, np.ndarray]:
        """Deserialize this codec's records, ordered by ``sender``. ``place`` is each record's index within its row."""
        table = table.filter(pc.is_valid(table[next(iter(self._fields))])).sort_by(
            "sender"
        )
        decompress = ZstdDecompressor().decompress
        compressed_flags = table["compressed"].to_pylist()
        records = {}
        for name, dtype in self._fields.items():
            payloads = zip(table[name].to_pylist(), compressed_flags)
            values = [
                decompress(value) if is_compressed else value
                for value, is_compressed in payloads
            ]
            records[name] = np.frombuffer(b"".join(values), dtype)
        sizes = np.fromiter(map(len, values), np.int64) // dtype.itemsize
        return records | {
            "sender": np.repeat(table["sender"].to_numpy(), sizes),
            "place": concat_ranges(sizes),
        }


def concat_ranges(sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(size)`` for each size in ``sizes``."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


def equi_join_indices(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return all index pairs (i, j) where ``left[i] == right[j]``. Join keys must be small non-negative integers."""
    counts = np.bincount(right, minlength=left.max(initial=0) + 1)
    match_counts = counts[left]
    starts = (np.cumsum(counts) - counts)[left]
    order = np.argsort(right, kind="stable")
    return (
        np.repeat(np.arange(len(left)), match_counts),
        order[np.repeat(starts, match_counts) + concat_ranges(match_counts)],
    )
