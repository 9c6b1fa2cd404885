import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.support import collect_sorted_rows, sample_data_dir
from tillhouse.llm.dimension_scan import ScanLayout, TopKSearch, BlockedVectors
from tillhouse.llm.neighbours import (
    IndexSettings,
    build_index,
    run_nearest_neighbours,
    search_index,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(results, vectors, query_stride):
    """Return recall@20 against a brute-force search, asserting that scores and their ranking are exact."""
    hits = 0
    query_ids = range(0, len(vectors), query_stride)
    for query_id in query_ids:
        scores = np.cumsum(vectors * vectors[query_id], axis=1)[:, -1]
        scores[query_id] = -np.inf
        query_rows = [row for row in results if row[0] == query_id]
        neighbour_ids = sorted(
            {row[2] for row in query_rows}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        assert (
            query_rows
            == [
                (query_id, rank, vec_id, scores[vec_id])
                for rank, vec_id in enumerate(neighbour_ids, 1)
            ]
            and len(query_rows) == 20
        )
        hits += len(set(neighbour_ids) & set(np.argsort(-scores, kind="stable")[:20]))
    return hits / (20 * len(query_ids))


def test_recall_on_sample_table(spark):
    table = pq.read_table(f"{sample_data_dir(0.1)}/embeddings.parquet").sort_by(
        "vec_id"
    )
    results = collect_sorted_rows(run_nearest_neighbours(spark, sample_data_dir(0.1)))
    assert compute_recall(results, np.array(table["embedding"].to_pylist()), 20) >= 0.93


@pytest.mark.parametrize("length_spread", [0, 0.7])
def test_recall_across_shards_with_skew_from_duplicate_vectors(spark, length_spread):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(30, 40))[rng.integers(0, 30, 4500)] + 0.5 * rng.normal(
        size=(4500, 40)
    )
    vectors *= rng.lognormal(0, length_spread, (4500, 1))
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(enumerate(vectors.tolist()), VECTORS_SCHEMA)
    index = build_index(
        vectors_df,
        settings=IndexSettings(
            sample_values=120_000, shard_values=20_000, queries_per_task=25
        ),
    )
    assert collect_sorted_rows(index.entries.groupBy("shard").count()) == [
        (shard, 500) for shard in range(9)
    ]
    assert length_spread or index.probes < len(index.centroids) / 3
    assert (
        compute_recall(
            collect_sorted_rows(
                search_index(index, vectors_df.filter("vec_id % 50 = 0"))
            ),
            vectors,
            50,
        )
        >= 0.93
    )


def test_prunes_distant_candidates_after_first_block():
    rng = np.random.default_rng(2)
    layout = ScanLayout(np.linalg.qr(rng.normal(size=(128, 128)))[0].astype(np.float32))
    near_vectors = 1 + 0.1 * rng.normal(size=(6, 128))
    far_vectors = rng.normal(size=(500, 128))
    search = TopKSearch(
        BlockedVectors(np.array([0]), near_vectors[:1], layout), 5, layout
    )
    query_indices = np.array([0])
    search.scan(
        query_indices, BlockedVectors(np.arange(1, 6), near_vectors[1:], layout)
    )
    candidates = BlockedVectors(np.arange(10, 510), far_vectors, layout)
    # Make the candidates match the query after the first block, so only early pruning can reject them.
    for candidate_block, query_block in zip(
        candidates.blocks[1:], search.queries.blocks[1:]
    ):
        candidate_block[:] = query_block
    search.scores[:] = 0.9 * search.queries.norms * candidates.norms.min()
    assert len(search.survivors(query_indices, candidates)[0]) < 100


def test_invalid_vectors_ties_and_duplicates(spark):
    invalid_vectors = [
        None,
        [0.0, 0.0],
        [1.0, None],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, -1.0]),
        (4, [-1.0, 0.0]),
        (4, [-1.0, 0.0]),
    ]
    rows = [
        (*row, "x")
        for row in [*valid_rows, (None, [9.0, 9.0]), *enumerate(invalid_vectors, 10)]
    ]
    vectors_df = spark.createDataFrame(rows, f"{VECTORS_SCHEMA}, score string")
    index = build_index(vectors_df)
    neighbours_df = search_index(index, vectors_df.filter("vec_id = 0 or vec_id >= 10"))
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
        (0, 4, 4, -1.0),
    ]
    assert search_index(index, vectors_df.limit(0)).collect() == []


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_no_candidates(spark, rows):
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    assert (
        search_index(
            build_index(vectors_df), spark.createDataFrame([(0, [1.0])], VECTORS_SCHEMA)
        ).collect()
        == []
    )
