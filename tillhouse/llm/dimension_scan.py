"""Block-wise vector scan with early pruning of candidates (Gao and Long, 2023).

After a random rotation, the fraction of a squared distance contributed by the first d of D dimensions follows
Beta(d / 2, (D - d) / 2) for any pair of vectors. After each block of dimensions, a hypothesis test can therefore
prune candidates that are unlikely to reach a query's top k. The remaining candidates are scored exactly.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tillhouse.llm.arrays import run_starts

# Above this fraction of active pairs, a dense matrix product is cheaper than gathering individual pairs.
_DENSE_FRACTION = 0.05

# Prevents float32 rounding errors from pruning ties.
_TOLERANCE = 1e-5


def l2_norms(vectors: np.ndarray) -> np.ndarray:
    max_abs = np.abs(vectors).max(axis=1)
    return max_abs * np.linalg.norm(vectors / max_abs[:, None], axis=1)


def normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    return (vectors / l2_norms(vectors)[:, None]).astype(np.float32)


def _beta_quantile(a: float, b: float, probability: float) -> float:
    edges = np.linspace(0, 1, 20_001)
    midpoints = (edges[1:] + edges[:-1]) / 2
    log_density = (a - 1) * np.log(midpoints) + (b - 1) * np.log1p(-midpoints)
    cumulative_mass = np.exp(log_density - log_density.max()).cumsum()
    return float(
        edges[1 + np.searchsorted(cumulative_mass, probability * cumulative_mass[-1])]
    )


@dataclass(frozen=True)
class ScanLayout:
    """Rotation and column block layout. ``significance`` is the per-test probability of pruning a true neighbour."""

    rotation: np.ndarray
    block_dimensions: int = 16
    significance: float = 0.002

    def blocks(self, rotated: np.ndarray) -> list[np.ndarray]:
        split_points = range(
            self.block_dimensions, len(self.rotation), self.block_dimensions
        )
        return [
            np.ascontiguousarray(block)
            for block in np.split(rotated, split_points, axis=1)
        ]

    @cached_property
    def critical_shares(self) -> list[float]:
        """The test's critical value after each block, as a fraction of the full squared distance."""
        total_dims = len(self.rotation)
        scanned_dims = range(self.block_dimensions, total_dims, self.block_dimensions)
        return [
            *(
                _beta_quantile(d / 2, (total_dims - d) / 2, 1 - self.significance)
                for d in scanned_dims
            ),
            1.0,
        ]


class BlockedVectors:
    """Vectors and their ids, plus a normalized, rotated copy split into column blocks."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, layout: ScanLayout):
        self.ids = ids
        self.columns = np.ascontiguousarray(vectors.T)
        self.norms = l2_norms(vectors)
        self.blocks = layout.blocks(normalize_vectors(vectors) @ layout.rotation)
        self.squares = [np.square(block).sum(axis=1) for block in self.blocks]


class TopKSearch:
    """Tracks the running top ``k`` candidates by inner product for each query."""

    def __init__(self, queries: BlockedVectors, k: int, layout: ScanLayout):
        self.queries, self._layout = queries, layout
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.zeros((len(queries.ids), k), np.int64)

    def survivors(
        self, query_rows: np.ndarray, candidates: BlockedVectors
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, candidate) index pairs that remain after pruning."""
        queries = self.queries
        # A candidate beats the k-th score only if the two unit vectors are within this squared distance.
        min_cosine = (self.scores[query_rows, -1] / queries.norms[query_rows])[
            :, None
        ] / candidates.norms
        sq_radius = (2 - 2 * min_cosine.clip(-2, 2)).astype(np.float32)
        is_active = queries.ids[query_rows, None] != candidates.ids
        sq_distance = np.zeros(sq_radius.shape, np.float32)
        for i, critical_value in enumerate(self._layout.critical_shares):
            query_block = queries.blocks[i][query_rows]
            candidate_block = candidates.blocks[i]
            if np.count_nonzero(is_active) > _DENSE_FRACTION * is_active.size:
                sq_distance += (
                    queries.squares[i][query_rows, None]
                    + candidates.squares[i]
                    - 2 * query_block @ candidate_block.T
                )
            else:
                rows, columns = np.nonzero(is_active)
                sq_distance[rows, columns] += np.square(
                    query_block[rows] - candidate_block[columns]
                ).sum(axis=1)
            is_active &= (sq_distance <= critical_value * sq_radius + _TOLERANCE) | (
                sq_radius >= 4
            )
        rows, columns = np.nonzero(is_active)
        return query_rows[rows], columns

    def scan(self, query_rows: np.ndarray, candidates: BlockedVectors) -> None:
        """Score the candidates and update the top k of the queries at ``query_rows``, excluding self-matches by id."""
        rows, columns = self.survivors(query_rows, candidates)
        scores = np.zeros(len(rows))
        for query_values, candidate_values in zip(
            self.queries.columns, candidates.columns
        ):
            scores += query_values[rows] * candidate_values[columns]
        meets_threshold = scores >= self.scores[rows, -1]
        updated_rows = np.unique(rows[meets_threshold])
        k = self.scores.shape[1]
        rows = np.concatenate([rows[meets_threshold], updated_rows.repeat(k)])
        ids = np.concatenate(
            [candidates.ids[columns[meets_threshold]], self.ids[updated_rows].ravel()]
        )
        scores = np.concatenate(
            [scores[meets_threshold], self.scores[updated_rows].ravel()]
        )
        order = np.lexsort((ids, -scores, rows))
        top_k = order[run_starts(rows[order])[:, None] + np.arange(k)]
        self.ids[updated_rows], self.scores[updated_rows] = ids[top_k], scores[top_k]
