"""Connected components, each labeled with its minimum node ID."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns, map_batches
from tillhouse.operators.components import connected_components
from tillhouse.operators.groups import with_aggregates
from tillhouse.runtime import stage_to_parquet

EDGES_PER_TASK = 1_000_000


def _contract_to_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Replace a partition's edges with an edge from each node to the minimum node in its local component."""
    edge_arrays = [
        np.stack([column.to_numpy() for column in batch.columns]) for batch in batches
    ]
    if not edge_arrays:
        return
    nodes, edge_index = np.unique(np.hstack(edge_arrays), return_inverse=True)
    edge_index = edge_index.reshape(2, -1)
    parents = np.arange(len(nodes))
    while (edge_index := edge_index[:, edge_index[0] != edge_index[1]]).size:
        np.minimum.at(parents, edge_index.max(axis=0), edge_index.min(axis=0))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        edge_index = parents[edge_index]
    yield nodes, nodes[parents]


def smallest_reachable(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Return each ``node`` with its minimum reachable node as ``component``, given materialized (left, right) edges.

    Each task contracts a bounded partition of the edges into star graphs. Stars from different tasks are then
    merged by distributed contraction.
    """
    num_tasks = max(1, math.ceil(edges.count() / edges_per_task))
    stars = map_batches(
        edges.select("left", "right").repartition(num_tasks),
        "left long, right long",
        _contract_to_stars,
    )
    if num_tasks == 1:
        return stage_to_parquet(stars.toDF("node", "component"))
    merged = with_aggregates(
        stage_to_parquet(connected_components(stars)),
        ["component"],
        {"smallest": F.min("node")},
    )
    return stage_to_parquet(merged.select("node", F.col("smallest").alias("component")))
