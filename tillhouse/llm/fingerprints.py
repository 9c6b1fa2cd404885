"""Document fingerprints for paragraph-level change detection, using invertible Bloom lookup tables (IBLTs).

Each distinct paragraph's digest is inserted into one cell in each of three sections. Subtracting one version's
sketch from another's cancels their common digests. A pure cell, which holds a single digest, can be decoded, and
removing that digest from its other cells can make them pure too (Eppstein, Goodrich, Uyeda and Varghese, 2011).
If this peeling stalls, both sketches are rebuilt with twice as many cells, so every difference is recovered.

A paragraph is a non-blank line with surrounding whitespace stripped. Its digest is its XXH3 hash.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from xxhash import xxh3_64_intdigest

from tillhouse.llm.arrays import lengths_to_offsets, lengths_to_row_indices, mix64
from tillhouse.llm.batches import Columns, as_bytes, with_computed_columns

FINGERPRINT_CELLS = 24

_SECTIONS = 3
_CELL_DTYPE = np.dtype([("digests", "<u8"), ("checks", "<u4"), ("count", "<i4")])
_CHANGES_SCHEMA = "struct<fingerprint: string, removed: array<long>, added: array<long>, likeness: double, cells: long>"


def paragraph_digests(text: bytes) -> set[int]:
    return set(
        map(xxh3_64_intdigest, filter(None, map(bytes.strip, text.splitlines())))
    )


def _compute_checksums(digests: np.ndarray) -> np.ndarray:
    return mix64(~digests).astype(np.uint32)


@dataclass
class SketchBatch:
    """A batch of equal-sized IBLT sketches, one per row of ``cells``."""

    cells: np.ndarray

    @classmethod
    def of(cls, digest_sets: Sequence[set[int]], num_cells: int) -> SketchBatch:
        if num_cells < _SECTIONS or num_cells % _SECTIONS:
            raise ValueError(
                f"The number of cells must be a positive multiple of {_SECTIONS}."
            )
        sketches = cls(np.zeros((len(digest_sets), num_cells), _CELL_DTYPE))
        digests = np.fromiter(chain.from_iterable(digest_sets), np.uint64)
        sketches._add(
            lengths_to_row_indices(np.array([len(s) for s in digest_sets])),
            digests,
            np.ones(len(digests), np.int32),
        )
        return sketches

    @classmethod
    def parse(cls, fingerprints: Sequence[str]) -> SketchBatch:
        buffer = bytearray().join(map(base64.b64decode, fingerprints))
        return cls(np.frombuffer(buffer, _CELL_DTYPE).reshape(len(fingerprints), -1))

    def fingerprints(self) -> list[str]:
        return [base64.b64encode(row.tobytes()).decode() for row in self.cells]

    def _places(self, rows: np.ndarray, digests: np.ndarray) -> np.ndarray:
        """Return, for each section, the digests' indices into the flattened ``cells`` array."""
        width = self.cells.shape[1] // _SECTIONS
        sections = np.arange(_SECTIONS, dtype=np.uint64)[:, None]
        return rows * self.cells.shape[1] + (
            sections * width + mix64(digests + sections) % width
        ).astype(np.int64)

    def _add(self, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray) -> None:
        cells = self.cells.reshape(-1)
        checksums = _compute_checksums(digests)
        for indices in self._places(rows, digests):
            np.add.at(cells["count"], indices, signs)
            np.bitwise_xor.at(cells["digests"], indices, digests)
            np.bitwise_xor.at(cells["checks"], indices, checksums)

    def __sub__(self, other: SketchBatch) -> SketchBatch:
        cells = self.cells.copy()
        cells["count"] -= other.cells["count"]
        cells["digests"] ^= other.cells["digests"]
        cells["checks"] ^= other.cells["checks"]
        return SketchBatch(cells)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Decode destructively. Return a mask of stalled sketches and the (rows, digests, signs) from the rest."""
        cells = self.cells.reshape(-1)
        num_cells = self.cells.shape[1]
        decoded = []
        # Each pass permanently clears a cell, barring a checksum collision; the sketch then counts as stalled.
        for _ in range(num_cells):
            indices = np.flatnonzero(np.abs(cells["count"]) == 1)
            rows = indices // num_cells
            digests = cells["digests"][indices]
            is_pure = (cells["checks"][indices] == _compute_checksums(digests)) & (
                self._places(rows, digests) == indices
            ).any(0)
            _, first_indices = np.unique(
                digests[is_pure] ^ mix64(rows[is_pure]), return_index=True
            )
            pure = np.flatnonzero(is_pure)[first_indices]
            decoded.append((rows[pure], digests[pure], cells["count"][indices[pure]]))
            if not len(pure):
                break
            self._add(rows[pure], digests[pure], -decoded[-1][2])
        is_stalled = self.cells.view(np.uint64).any(axis=1)
        rows, digests, signs = map(np.concatenate, zip(*decoded))
        is_valid = ~is_stalled[rows]
        return is_stalled, rows[is_valid], digests[is_valid], signs[is_valid]


def describe_changes(
    old_counts: np.ndarray, rows: np.ndarray, digests: np.ndarray, signs: np.ndarray
) -> Columns:
    """Return each row's removed and added digests and Jaccard similarity, given its old paragraph count and diff."""
    digests = digests.view(np.int64)

    def collect_digests(mask: np.ndarray) -> pa.Array:
        offsets = lengths_to_offsets(np.bincount(rows[mask], minlength=len(old_counts)))
        return pa.ListArray.from_arrays(
            offsets, digests[mask][np.lexsort((digests[mask], rows[mask]))]
        )

    removed = collect_digests(signs > 0)
    added = collect_digests(signs < 0)
    intersection = old_counts - removed.value_lengths().to_numpy()
    union = old_counts + added.value_lengths().to_numpy()
    return (
        removed,
        added,
        np.divide(intersection, union, out=np.ones(len(old_counts)), where=union > 0),
    )


def _reconcile_sketches(
    old: list[set[int]], new: list[set[int]], num_cells: int
) -> pa.StructArray:
    """Subtract and decode each pair of sketches, retrying stalled pairs with twice as many cells."""
    fingerprints = SketchBatch.of(new, num_cells).fingerprints()
    pending, sizes, decoded = np.arange(len(old)), np.zeros(len(old), np.int64), []
    while len(pending):
        sizes[pending] = num_cells
        before, after = (
            SketchBatch.of([version[row] for row in pending], num_cells)
            for version in (old, new)
        )
        is_stalled, rows, digests, signs = (before - after).peel()
        decoded.append((pending[rows], digests, signs))
        pending, num_cells = pending[is_stalled], 2 * num_cells
    old_counts = np.array([len(digest_set) for digest_set in old])
    removed, added, similarity = describe_changes(
        old_counts, *map(np.concatenate, zip(*decoded))
    )
    changes = {
        "fingerprint": fingerprints,
        "removed": removed,
        "added": added,
        "likeness": similarity,
        "cells": sizes,
    }
    return pa.record_batch(changes).to_struct_array()


def fingerprint_texts(
    documents: DataFrame,
    text: str = "text",
    versions: Mapping[str, str] | None = None,
    cells: int = FINGERPRINT_CELLS,
) -> DataFrame:
    """Add a Base64-encoded sketch of each full text as ``fingerprint``, and diff the text against other versions.

    ``versions`` maps each output struct column to the input column holding the version to compare. The struct
    contains that version's ``fingerprint``, the sorted ``removed`` and ``added`` digests, the number of ``cells``
    at which decoding succeeded, and ``likeness``, the Jaccard similarity of the two paragraph sets.

    A fingerprint has a fixed size and depends only on the set of paragraphs; use ``SketchBatch.parse`` to
    deserialize it. Null, empty and blank texts all produce the empty sketch and have similarity 1 to each other.
    Duplicate rows are preserved, and existing columns with the same names are replaced. No shuffle is required.
    """
    versions = versions or {}

    def fingerprint_batch(*columns: pa.Array) -> Columns:
        base, *others = (
            [paragraph_digests(value) for value in as_bytes(column)]
            for column in columns
        )
        return [
            SketchBatch.of(base, cells).fingerprints(),
            *(_reconcile_sketches(base, other, cells) for other in others),
        ]

    schema = ", ".join(
        ["fingerprint string", *(f"`{name}` {_CHANGES_SCHEMA}" for name in versions)]
    )
    return with_computed_columns(
        documents, schema, fingerprint_batch, text, *versions.values()
    )
