"""Compute word shingle sets, MinHash signatures and exact intersection sizes for batches of texts."""

import numpy as np
import pyarrow as pa

from tillhouse.llm.arrays import (
    hash_rows,
    lengths_to_offsets,
    run_starts,
    iter_runs,
    mix64,
    spans,
)
from tillhouse.llm.words import split_lowercase_words

# Small enough for a chunk to stay in the CPU cache across all permutations.
_SHINGLES_PER_CHUNK = 2**15


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A non-blank text with fewer than ``width`` words yields a single shingle.
    """
    words = split_lowercase_words(texts)
    offsets = lengths_to_offsets(words.counts + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[spans(offsets[:-1], words.counts)] = words.distinct_hashes()[words.indices]
    hashes = hash_rows(
        [padded[shift : len(padded) - width + shift + 1] for shift in range(width)]
    )
    sizes = np.maximum(words.counts - width + 1, words.counts > 0)
    sorted_shingles = (
        np.sort(hashes[start : start + size])
        for start, size in zip(offsets.tolist(), sizes.tolist())
    )
    return [shingles[run_starts(shingles)] for shingles in sorted_shingles]


def minhash_signatures(sets: list[np.ndarray], num_permutations: int) -> np.ndarray:
    """Return 16 bits of each set's minimum shingle under each permutation, or zeros for an empty set."""
    multipliers = mix64(np.arange(num_permutations)).astype(np.uint32) | 1
    sizes = np.array([len(shingles) for shingles in sets])
    nonempty_rows = np.flatnonzero(sizes)
    min_hashes = np.zeros((num_permutations, len(sets)), np.uint32)
    for chunk in iter_runs(np.cumsum(sizes[nonempty_rows]) // _SHINGLES_PER_CHUNK):
        rows = nonempty_rows[chunk]
        shingles, offsets = (
            np.concatenate([sets[row] for row in rows]).astype(np.uint32),
            lengths_to_offsets(sizes[rows])[:-1],
        )
        min_hashes[:, rows] = [
            np.minimum.reduceat(shingles * multiplier, offsets)
            for multiplier in multipliers
        ]
    # The minima are biased towards zero. Invert the permutation to recover the shingle hash, whose bits are uniform.
    inverses = np.array(
        [pow(multiplier, -1, 2**32) for multiplier in multipliers.tolist()], np.uint32
    )
    return (min_hashes.T * inverses >> 16).astype(np.uint16, order="C")


def intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    """Return the size of the intersection of two sets produced by ``shingle_sets``."""
    merged = np.sort(np.concatenate([left, right]), kind="stable")
    return int(np.count_nonzero(merged[1:] == merged[:-1]))
