"""Candidate pair generation with an LSH forest (Bawa, Condie and Ganesan, 2005).

Each tree sorts the documents by a different band of their MinHash signatures. A *region* is a run of documents
with a common prefix. A document's candidates are its neighbours in the shallowest region within the size limit,
so the depth adapts: short prefixes where documents are sparse, long ones where they are dense.
The trees are range-partitioned, which spreads even the densest region across tasks and avoids skew.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns, as_bytes, map_batches


@dataclass(frozen=True)
class LSHForestConfig:
    """LSH forest parameters. A pair with similarity s shares no region with probability (1 - s^min_depth)^trees.

    With the defaults, this is 5e-6 at a similarity of 0.75, and 5e-8 at 0.8.
    """

    trees: int = 32
    min_depth: int = 4
    max_depth: int = 8
    region_size: int = 8

    @property
    def signature_length(self) -> int:
        return self.trees * self.max_depth

    def _depths(self, prefix_lengths: np.ndarray) -> np.ndarray:
        """Compute each row's depth from the common prefix lengths of adjacent rows."""
        size = self.region_size
        overflow_depths = sliding_window_view(np.pad(prefix_lengths, size), size).min(
            axis=1
        )
        return np.maximum(
            sliding_window_view(overflow_depths, size + 1).max(axis=1) + 1,
            self.min_depth,
        )

    def _neighbours(
        self, prefix_lengths: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield (rows, later rows in the same region, common prefix lengths), plus self-pairs for oversized regions."""
        depths = self._depths(prefix_lengths)
        overflow_rows = np.flatnonzero(depths > self.min_depth)
        yield overflow_rows, overflow_rows, depths[overflow_rows]
        pair_depths = prefix_lengths
        for offset in range(1, self.region_size):
            rows = np.flatnonzero(
                pair_depths
                >= (self.min_depth if offset == 1 else depths[: len(pair_depths)])
            )
            yield rows, rows + offset, pair_depths[rows]
            pair_depths = np.minimum(pair_depths[:-1], prefix_lengths[offset:])

    def scan(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield candidate pairs from one partition of sorted (path, doc_id) rows.

        The first and last regions may cross partition boundaries, so they are treated as oversized.
        """
        paths = np.empty((0, self.max_depth + 1), np.uint16)
        ids = np.empty(0, np.int64)
        last_region = None
        for batch in batches:
            batch_paths = np.frombuffer(
                b"".join(as_bytes(batch["path"])), np.uint16
            ).reshape(-1, paths.shape[1])
            paths = np.concatenate([paths[-self.region_size :], batch_paths])
            ids = np.concatenate([ids[-self.region_size :], batch["doc_id"].to_numpy()])
            prefix_lengths = (
                np.logical_and.accumulate(paths[1:] == paths[:-1], axis=1).sum(axis=1)
                - 1
            )
            regions = np.concatenate([[0], np.cumsum(prefix_lengths < self.min_depth)])
            if last_region is None:
                yield _self_pairs(ids[regions == 0])
            last_region = ids[regions == regions[-1]]
            left, right, pair_depths = map(
                np.concatenate, zip(*self._neighbours(prefix_lengths))
            )
            yield np.minimum(ids[left], ids[right]), np.maximum(
                ids[left], ids[right]
            ), pair_depths
        if last_region is not None:
            yield _self_pairs(last_region)


def _self_pairs(ids: np.ndarray) -> Columns:
    return ids, ids, np.zeros_like(ids)


def find_candidate_pairs(signatures: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return candidate pairs ``left`` < ``right`` from (doc_id, signature) rows, with ``depth`` summed across trees.

    A self-pair (``left`` = ``right``) flags a document in an oversized region, which may contain more matches.
    """
    band_bytes = 2 * forest.max_depth
    paths = [
        F.concat(
            F.lit(tree.to_bytes(2, "big")),
            F.substring("signature", tree * band_bytes + 1, band_bytes),
        )
        for tree in range(forest.trees)
    ]
    entries = signatures.select(F.explode(F.array(paths)).alias("path"), "doc_id")
    sorted_entries = entries.repartitionByRange("path", "doc_id").sortWithinPartitions(
        "path", "doc_id"
    )
    pairs = map_batches(
        sorted_entries, "left long, right long, depth long", forest.scan
    )
    return pairs.groupBy("left", "right").agg(F.sum("depth").alias("depth"))
