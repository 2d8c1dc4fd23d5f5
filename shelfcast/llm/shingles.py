"""Task-local steps of near-duplicate detection: shingling and pairwise comparison within a tile."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfcast.llm.set_sketch import (
    REGISTER_TYPE,
    REGISTERS,
    JointEstimate,
    compute_set_sketches,
)
from shelfcast.llm.texts import (
    Words,
    lengths_to_offsets,
    concat_ranges,
    iter_ngram_hashes,
)

SKETCH_TYPE = "size bigint, fingerprint binary, registers binary"
SET_TYPE = f"{SKETCH_TYPE}, shingles array<bigint>"


def describe(texts: pa.Array, width: int, with_shingles: bool) -> pa.StructArray:
    """Sketch each text's shingle set as a ``SKETCH_TYPE``, or ``SET_TYPE`` if ``with_shingles``."""
    shingle_sets = compute_shingle_sets(texts, width)
    sizes = np.array([len(shingles) for shingles in shingle_sets], np.int64)
    elements = np.concatenate([np.zeros(0, np.uint64), *shingle_sets])
    registers = compute_set_sketches(elements, sizes)
    fields = {
        "size": pa.array(sizes),
        "fingerprint": pa.array(
            [xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets], pa.binary()
        ),
        "registers": pa.array([row.tobytes() for row in registers], pa.binary()),
    }
    if with_shingles:
        fields["shingles"] = pa.ListArray.from_arrays(
            lengths_to_offsets(sizes), elements.view(np.int64)
        )
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit hashes of each text's ``width``-word shingles."""
    words = Words.of(pc.ascii_lower(texts))
    ngram_hashes = dict(iter_ngram_hashes(words.hashes(), width))
    shingle_sets = []
    for start, count in zip(words.offsets.tolist(), words.counts.tolist()):
        length = min(max(count, 1), width)
        hashes = np.sort(ngram_hashes[length][start : start + count - length + 1])
        shingle_sets.append(
            np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])
        )
    return shingle_sets


def link_tile(tile: pa.Table, threshold: Fraction, max_miss_rate: float) -> pa.Table:
    """Link a tile's similar documents, returning fewer (``id``, ``root``) edges than input rows.

    Documents with the same ``known_root`` are already connected, and those with the same ``side``
    are not compared. Candidate pairs that pass the sketch filter are verified by exact Jaccard
    similarity. The root of each connected component is its document with the lowest ``priority``.
    """
    tile = tile.sort_by([("priority", "ascending"), ("id", "ascending")])
    sizes = tile["size"].to_numpy()
    sides = tile["side"].to_numpy()
    offsets = lengths_to_offsets(sizes)
    shingles = pc.list_flatten(tile["shingles"]).to_numpy().view(np.uint64)
    register_bytes = b"".join(tile["registers"].to_pylist())
    registers = np.frombuffer(register_bytes, REGISTER_TYPE).reshape(-1, REGISTERS)
    initial_components = pc.index_in(tile["known_root"], tile["known_root"]).to_numpy()
    components = initial_components.copy()

    for row in range(len(tile) - 1):
        is_candidate = (components[row:] != components[row]) & (
            sides[row:] != sides[row]
        )
        candidates = row + np.flatnonzero(is_candidate)
        if not len(candidates):
            continue
        estimate = JointEstimate(
            registers[row], sizes[row], registers[candidates], sizes[candidates]
        )
        candidates = candidates[estimate.may_reach(float(threshold), max_miss_rate)]

        row_shingles = shingles[offsets[row] : offsets[row + 1]]
        candidate_shingles = shingles[
            concat_ranges(offsets[candidates], sizes[candidates])
        ]
        is_shared = (
            row_shingles.take(
                np.searchsorted(row_shingles, candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        intersection_sizes = np.diff(
            lengths_to_offsets(is_shared)[lengths_to_offsets(sizes[candidates])]
        )
        union_sizes = sizes[row] + sizes[candidates] - intersection_sizes
        matches = candidates[
            intersection_sizes * threshold.denominator
            >= union_sizes * threshold.numerator
        ]
        if len(matches):
            components_to_merge = components[np.append(matches, row)]
            components[np.isin(components, components_to_merge)] = (
                components_to_merge.min()
            )

    merged_roots = np.flatnonzero(
        (initial_components == np.arange(len(tile)))
        & (components != initial_components)
    )
    return pa.table(
        {
            "id": tile["id"].take(merged_roots),
            "root": tile["id"].take(components[merged_roots]),
        }
    )
