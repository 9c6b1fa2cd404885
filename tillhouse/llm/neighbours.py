"""Approximate nearest neighbours by inner product, using an inverted file (IVF) index and an adaptive dimension scan.

Centroids are fitted on a bounded sample, and each vector is assigned to its nearest centroid's list. The lists are
concatenated and split into equal-sized shards, so a skewed list simply spans more shards. Each query is routed
once to every shard containing a list it probes. Each task searches one shard for one batch of its queries.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_row_indices, run_starts, iter_runs, spans
from tillhouse.llm.batches import (
    Columns,
    make_batch_builder,
    map_batches,
    with_computed_columns,
)
from tillhouse.llm.corpus import read_table
from tillhouse.llm.dimension_scan import (
    ScanLayout,
    TopKSearch,
    BlockedVectors,
    normalize_vectors,
)
from tillhouse.operators.joins import enrich
from tillhouse.operators.ordering import number_rows
from tillhouse.runtime import stage_to_parquet

_RESULT_SCHEMA = "query_id long, vec_id long, score double"
_KMEANS_ITERATIONS = 8
_SAMPLE_PER_LIST = 16
_CALIBRATION_QUERIES = 256
_VECTORS_PER_BATCH = 256


@dataclass(frozen=True)
class IndexSettings:
    """``sample_values`` limits the vector components collected to fit the index, and ``shard_values`` limits
    those in one task. The number of probed lists is calibrated to reach the target ``recall`` on the sample.
    """

    recall: float = 0.97
    sample_values: int = 2**22
    shard_values: int = 2**20
    queries_per_task: int = 1024
    seed: int = 1


@dataclass(frozen=True)
class VectorIndex:
    """The materialized (shard, list, vec_id, vector) ``entries`` and the metadata needed to route queries to them.

    ``shard_ranges`` holds each list's first shard and shard count.
    """

    entries: DataFrame
    centroids: np.ndarray
    shard_ranges: np.ndarray
    probes: int
    layout: ScanLayout
    settings: IndexSettings


def _filter_valid_vectors(
    vectors: DataFrame, id_col: str, vector_col: str
) -> DataFrame:
    rows = vectors.select(
        F.col(id_col).cast("long"), F.col(vector_col).cast("array<double>")
    ).toDF("vec_id", "vector")
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    return rows.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("vector", lambda value: value != 0)
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(-1, dimensions)


def _assign_to_centroids(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    batches = np.array_split(
        normalize_vectors(vectors), len(vectors) // _VECTORS_PER_BATCH + 1
    )
    return np.concatenate([(batch @ centroids.T).argmax(axis=1) for batch in batches])


def _fit_centroids(sample: np.ndarray, num_lists: int) -> np.ndarray:
    """Fit spherical k-means, initialized from the first ``num_lists`` vectors of a randomly ordered sample."""
    unit_vectors = normalize_vectors(sample)
    centroids = np.unique(unit_vectors[:num_lists], axis=0)
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _assign_to_centroids(unit_vectors, centroids), unit_vectors)
        is_nonzero = sums.any(axis=1)
        centroids[is_nonzero] = normalize_vectors(sums[is_nonzero])
    return centroids


def _estimate_nprobe(
    sample: np.ndarray, centroids: np.ndarray, k: int, recall: float
) -> int:
    """Estimate how many lists a query must probe to reach the target ``recall``, using a held-out sample."""
    if len(sample) <= _SAMPLE_PER_LIST * k:
        return len(centroids)
    list_ids = _assign_to_centroids(sample, centroids)
    ranks = []
    for row, query in enumerate(sample[:_CALIBRATION_QUERIES]):
        scores = sample @ query
        scores[row] = -np.inf
        ranks.append(
            np.argsort(np.argsort(-(centroids @ query)))[
                list_ids[np.argpartition(scores, -k)[-k:]]
            ]
        )
    return math.ceil(np.quantile(ranks, recall)) + 1


def build_index(
    vectors: DataFrame,
    k: int = 20,
    settings: IndexSettings = IndexSettings(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> VectorIndex:
    """Build an index of all valid rows, tuned for searches of about ``k`` neighbours.

    A row is skipped if its id is null, or its vector is null, zero, not of the most common length, or contains a
    null or non-finite value. Duplicate rows are all indexed. Other columns are ignored.
    """
    rows = _filter_valid_vectors(vectors, id_col, vector_col)
    size_counts = rows.groupBy(F.size("vector").alias("size")).count()
    dimensions, num_vectors = size_counts.orderBy(F.desc("count"), "size").first() or (
        1,
        0,
    )
    rows = rows.filter(F.size("vector") == dimensions)

    max_samples = settings.sample_values // dimensions
    rng = np.random.default_rng(settings.seed)
    random_key = F.xxhash64(F.lit(settings.seed), "vec_id", "vector")
    sample = (
        rows.filter(F.pmod(random_key, F.lit(max(num_vectors, 1))) < max_samples)
        .orderBy(random_key)
        .limit(max_samples)
    )
    train, holdout = np.array_split(
        _to_matrix(sample.toArrow()["vector"], dimensions), 2
    )
    num_lists = max(1, min(math.isqrt(num_vectors), len(train) // _SAMPLE_PER_LIST))
    centroids = _fit_centroids(
        train if len(train) else np.ones((1, dimensions)), num_lists
    )

    def assign_lists(batch: pa.Array) -> Columns:
        return [_assign_to_centroids(_to_matrix(batch, dimensions), centroids)]

    shard_size = max(1, settings.shard_values // dimensions)
    numbered = number_rows(
        with_computed_columns(rows, "list long", assign_lists, "vector"),
        ["list", "vec_id"],
        "place",
        start=0,
    )
    entries = stage_to_parquet(
        numbered.select(
            F.expr(f"place div {shard_size}").alias("shard"), "list", "vec_id", "vector"
        )
    )
    shard_ranges = np.zeros((len(centroids), 2), np.int64)
    for list_id, first_shard, last_shard in (
        entries.groupBy("list").agg(F.min("shard"), F.max("shard")).collect()
    ):
        shard_ranges[list_id] = first_shard, last_shard - first_shard + 1
    rotation = np.linalg.qr(rng.standard_normal((dimensions, dimensions)))[0].astype(
        np.float32
    )
    nprobe = _estimate_nprobe(holdout, centroids, k, settings.recall)
    return VectorIndex(
        entries, centroids, shard_ranges, nprobe, ScanLayout(rotation), settings
    )


def _route_queries(queries: DataFrame, index: VectorIndex) -> DataFrame:
    """Return one row per query and shard, with the ``lists`` that the query probes in that shard."""
    centroids = index.centroids
    shard_ranges = index.shard_ranges
    nprobe = index.probes

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), _VECTORS_PER_BATCH):
                ids, vectors = batch.slice(start, _VECTORS_PER_BATCH).columns
                similarities = (
                    normalize_vectors(_to_matrix(vectors, centroids.shape[1]))
                    @ centroids.T
                )
                list_ids = np.sort(
                    np.argpartition(similarities, -nprobe, axis=1)[:, -nprobe:], axis=1
                ).ravel()
                shards = spans(*shard_ranges[list_ids].T)
                probe_indices = lengths_to_row_indices(shard_ranges[list_ids, 1])
                route_starts = run_starts(shards * len(ids) + probe_indices // nprobe)
                query_indices = probe_indices[route_starts] // nprobe
                probed_lists = pa.ListArray.from_arrays(
                    np.append(route_starts, len(probe_indices)), list_ids[probe_indices]
                )
                yield shards[route_starts], ids.take(query_indices), vectors.take(
                    query_indices
                ), probed_lists

    return map_batches(
        queries,
        "shard long, vec_id long, vector array<double>, lists array<long>",
        route_batches,
    )


def _search_shard(
    queries: pa.Table, entries: pa.Table, k: int, layout: ScanLayout
) -> Columns:
    def to_blocked_vectors(table: pa.Table) -> BlockedVectors:
        return BlockedVectors(
            table["vec_id"].to_numpy(),
            _to_matrix(table["vector"], len(layout.rotation)),
            layout,
        )

    search = TopKSearch(to_blocked_vectors(queries), k, layout)
    probed_lists = queries["lists"].combine_chunks()
    probed_list_ids = probed_lists.flatten().to_numpy()
    query_indices = lengths_to_row_indices(probed_lists.value_lengths().to_numpy())
    entries = entries.sort_by([("list", "ascending"), ("vec_id", "ascending")])
    list_ids = entries["list"].to_numpy()
    for list_range in iter_runs(list_ids):
        if len(
            active_queries := query_indices[
                probed_list_ids == list_ids[list_range.start]
            ]
        ):
            for start in range(list_range.start, list_range.stop, _VECTORS_PER_BATCH):
                search.scan(
                    active_queries,
                    to_blocked_vectors(
                        entries[
                            start : min(start + _VECTORS_PER_BATCH, list_range.stop)
                        ]
                    ),
                )
    rows, cols = np.nonzero(search.scores > -np.inf)
    return search.queries.ids[rows], search.ids[rows, cols], search.scores[rows, cols]


def search_index(
    index: VectorIndex,
    queries: DataFrame,
    k: int = 20,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each valid query's approximate top ``k``: query_id, 1-based rank, vec_id and exact inner product score.

    Ties go to the smaller id, and a query never matches its own id. Queries are deduplicated by id, keeping the
    lexicographically smallest vector. The result is empty if there are no queries or candidates.
    """
    layout = index.layout
    build_batch = make_batch_builder(_RESULT_SCHEMA)
    queries = _filter_valid_vectors(queries, id_col, vector_col).filter(
        F.size("vector") == len(layout.rotation)
    )
    routed_queries = stage_to_parquet(
        _route_queries(
            queries.groupBy("vec_id").agg(F.min("vector").alias("vector")), index
        )
    )
    task_counts = stage_to_parquet(
        routed_queries.groupBy("shard").agg(
            F.ceil(F.count("*") / index.settings.queries_per_task).alias("tasks")
        )
    )
    routed_queries, entries = (
        enrich(df, "vec_id", [(task_counts, ["shard"])])
        for df in (routed_queries, index.entries)
    )
    routed_queries = routed_queries.withColumn(
        "task", F.pmod(F.xxhash64("vec_id"), F.col("tasks"))
    ).drop("tasks")
    entries = entries.withColumn(
        "task", F.explode(F.sequence(F.lit(0), F.col("tasks") - 1))
    ).drop("tasks")

    def search_group(query_table: pa.Table, entry_table: pa.Table) -> pa.Table:
        return pa.table(
            build_batch(
                _search_shard(query_table, entry_table, k, layout)
                if len(query_table)
                else [[], [], []]
            )
        )

    candidates = (
        routed_queries.groupBy("shard", "task")
        .cogroup(entries.groupBy("shard", "task"))
        .applyInArrow(search_group, _RESULT_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def run_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is a multiple of 20, searching all embeddings."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return search_index(
        build_index(embeddings), embeddings.filter(F.col("vec_id") % 20 == 0)
    )
