"""Connected components of a graph represented as an edge list."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.keys import draw
from tillhouse.operators.joins import enrich
from tillhouse.runtime import stage_to_parquet


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to the node with the lowest pseudorandom value among itself and its neighbours."""
    representative = F.when(
        draw(seed, "left") < draw(seed, "right"), F.col("left")
    ).otherwise(F.col("right"))
    candidates = edges.select(
        F.explode(F.array("left", "right")).alias("node"),
        representative.alias("component"),
    )
    return candidates.groupBy("node").agg(
        F.min_by("component", draw(seed, "component")).alias("component")
    )


def _contract_edges(edges: DataFrame, representatives: DataFrame) -> DataFrame:
    """Replace each endpoint with its representative, then drop self-loops and duplicate edges."""
    lookups = [
        (representatives.toDF(side, f"{side}_leader"), [side])
        for side in ("left", "right")
    ]
    edges = enrich(edges, F.struct("left", "right"), lookups)
    endpoints = ("left_leader", "right_leader")
    contracted = edges.select(
        F.least(*endpoints).alias("left"), F.greatest(*endpoints).alias("right")
    )
    return contracted.filter(F.col("left") != F.col("right")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in the (``left``, ``right``) edges with a representative node of its ``component``.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration merges every node into a random
    neighbour, which removes a constant fraction of the nodes in expectation. A chain therefore takes
    O(log n) iterations, each on a smaller table. Edges of high-degree nodes are aggregated or salted to avoid skew.
    """
    mappings = []
    edges = stage_to_parquet(edges.select("left", "right"))
    for seed in count():
        mappings.append(stage_to_parquet(_choose_representatives(edges, seed)))
        # Stage to Parquet because a checkpoint would retain Spark's size estimate, which each later join multiplies.
        edges = stage_to_parquet(_contract_edges(edges, mappings[-1]))
        if edges.isEmpty():
            break

    labels = mappings.pop()
    for mapping in reversed(mappings):
        merged = enrich(
            mapping,
            "node",
            [
                (
                    stage_to_parquet(labels.toDF("component", "merged_into")),
                    ["component"],
                )
            ],
        )
        labels = merged.select(
            "node", F.coalesce("merged_into", "component").alias("component")
        )
    return labels
