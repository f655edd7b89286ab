"""Document comparison within a tile: a MinHash band bucket, or a size-bounded part of one.

Both steps take a batch of complete tiles and return at most one row per member. Pairs never leave the task.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa

from skyledger.llm.batches import find_run_boundaries
from skyledger.llm.odd_sketch import LshScheme, hash_shingles


def screen(members: pa.RecordBatch, scheme: LshScheme) -> pa.RecordBatch:
    """Return the members that appear in a candidate pair, so that only their text needs to be fetched."""
    left, right, _ = _find_candidate_pairs(members, scheme)
    return members.take(np.union1d(left, right))


def confirm(members: pa.RecordBatch, scheme: LshScheme) -> pa.RecordBatch:
    """Return component edges (``a``, ``b``) connecting all candidate pairs whose exact similarity meets the threshold.

    Pairs are checked by ascending sketch distance, so most pairs in a group of near-duplicates are already connected
    and can be skipped.
    """
    left, right, distance = _find_candidate_pairs(members, scheme)
    tile_bounds = find_run_boundaries(members["tile"].to_numpy())
    tile = np.searchsorted(tile_bounds, left, "right")
    order = np.lexsort((distance, tile))
    pair_bounds = np.searchsorted(tile[order], np.arange(len(tile_bounds)), "right")
    components = members["component_id"].to_pylist()
    edges = []
    for (start, end), (low, high) in zip(
        pairwise(tile_bounds.tolist()), pairwise(pair_bounds.tolist())
    ):
        shingle_sets = [
            hash_shingles(text, scheme.shingle_width)
            for text in members["text"][start:end].to_pylist()
        ]
        pairs = zip(
            (left[order[low:high]] - start).tolist(),
            (right[order[low:high]] - start).tolist(),
        )
        edges += _find_spanning_edges(
            components[start:end], shingle_sets, pairs, scheme
        )
    return pa.record_batch(list(np.array(edges, np.int64).reshape(-1, 2).T), ["a", "b"])


def _find_candidate_pairs(members: pa.RecordBatch, scheme: LshScheme) -> np.ndarray:
    """Return the row indices and sketch distance of each pair that passes the size and sketch filters.

    A pair is emitted only for its first shared band. Members with the same non-zero ``side`` are not compared.
    """
    tile, band, side, component, size = (
        members[name].to_numpy()
        for name in ("tile", "band", "side", "component_id", "n_shingles")
    )
    bands = members["bands"].flatten().to_numpy().reshape(len(members), -1)
    sketches = np.frombuffer(
        b"".join(members["sketch"].to_pylist()), np.uint64
    ).reshape(len(members), -1)
    tile_bounds = find_run_boundaries(tile)
    tile_end = np.repeat(tile_bounds[1:], np.diff(tile_bounds))

    pairs = [np.empty((3, 0), np.int32)]
    rows = np.arange(len(members))
    for offset in range(1, np.diff(tile_bounds).max()):
        rows = rows[rows + offset < tile_end[rows]]
        left = rows[
            (component[rows] != component[rows + offset])
            & (side[rows] * side[rows + offset] <= 0)
        ]
        left = left[
            scheme.links(
                np.minimum(size[left], size[left + offset]),
                np.maximum(size[left], size[left + offset]),
            )
        ]
        distance = np.bitwise_count(sketches[left] ^ sketches[left + offset]).sum(
            axis=1, dtype=np.int32
        )
        left = left[distance <= scheme.max_distance]
        distance = distance[distance <= scheme.max_distance]
        is_first_shared_band = (bands[left] == bands[left + offset]).argmax(
            axis=1
        ) == band[left]
        pairs.append(
            np.stack([left, left + offset, distance], dtype=np.int32)[
                :, is_first_shared_band
            ]
        )
    return np.concatenate(pairs, axis=1)


def _find_spanning_edges(
    components: list[int], shingle_sets: list[np.ndarray], pairs: zip, scheme: LshScheme
) -> list[tuple[int, int]]:
    parent = dict(zip(components, components))

    def find_root(component: int) -> int:
        while parent[component] != component:
            parent[component] = component = parent[parent[component]]
        return component

    bitmaps = _build_shingle_bitmaps(shingle_sets)
    for a, b in pairs:
        root_a = find_root(components[a])
        root_b = find_root(components[b])
        if root_a != root_b:
            overlap = (bitmaps[a] & bitmaps[b]).bit_count()
            if overlap and scheme.links(
                overlap, len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
            ):
                parent[max(root_a, root_b)] = min(root_a, root_b)
    return [
        (find_root(component), component)
        for component in parent
        if parent[component] != component
    ]


def _build_shingle_bitmaps(shingle_sets: list[np.ndarray]) -> list[int]:
    """Encode each set as a bitmap over the shingles found in multiple sets, so intersection is one bitwise AND."""
    _, shingle_ids, counts = np.unique(
        np.concatenate(shingle_sets), return_inverse=True, return_counts=True
    )
    bit_index = np.where(counts > 1, np.cumsum(counts > 1), 0)
    width, bitmaps = bit_index.max(initial=0) + 1, []
    for set_bits in np.split(
        bit_index[shingle_ids],
        np.cumsum([len(shingles) for shingles in shingle_sets[:-1]]),
    ):
        present = np.zeros(width, bool)
        present[set_bits] = True
        bitmaps.append(int.from_bytes(np.packbits(present[1:]).tobytes()))
    return bitmaps
