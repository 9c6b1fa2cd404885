"""Group near-duplicate documents using MinHash signatures and an LSH forest.

1. Sketch every text in one pass. Documents with identical shingle sets are deduplicated to their smallest id.
2. Generate candidate pairs with the forest. In dense regions it uses longer prefixes and can miss pairs, so
   documents in those regions also go through an exact prefix filter.
3. Verify each document's most likely pairs on the full sets, which connects most groups. Remaining candidates
   need verifying only if they span different groups. A group of n copies therefore costs about n comparisons
   rather than n squared, and no edge that would change a group is skipped.

Only the texts of candidates are ever shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tillhouse.llm.batches import Columns, with_computed_columns
from tillhouse.llm.components import smallest_reachable
from tillhouse.llm.corpus import read_table
from tillhouse.llm.lsh_forest import LSHForestConfig, find_candidate_pairs
from tillhouse.llm.minhash import intersection_size, shingle_sets, minhash_signatures
from tillhouse.llm.prefix_filter import (
    find_leader_pairs,
    find_unconnected_pairs,
    build_prefix_index,
)
from tillhouse.operators.joins import enrich, lookup
from tillhouse.runtime import repartition_if_small, stage_to_parquet

# Broadcast tables of up to this many ids to avoid shuffling the texts.
_MAX_BROADCAST_IDS = 1_000_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if the Jaccard similarity of their ``words``-word shingles is at least ``percent`` percent."""

    words: int = 5
    percent: int = 75

    def sets(self, texts: pa.Array) -> Columns:
        return [
            [shingles.view(np.int64) for shingles in shingle_sets(texts, self.words)]
        ]

    def holds(self, left: pa.Array, right: pa.Array) -> Columns:
        texts = pa.concat_arrays([left, right]).dictionary_encode()
        sets = shingle_sets(texts.dictionary, self.words)
        pairs = [
            (sets[i], sets[j]) for i, j in texts.indices.to_numpy().reshape(2, -1).T
        ]
        overlaps, total_sizes = np.array(
            [(intersection_size(a, b), len(a) + len(b)) for a, b in pairs]
        ).T
        return [
            (overlaps > 0) & (100 * overlaps >= self.percent * (total_sizes - overlaps))
        ]


def _compute_sketches(
    texts: DataFrame, similarity: SimilarityConfig, lsh_config: LSHForestConfig
) -> DataFrame:
    def sketch_batch(batch: pa.Array) -> Columns:
        sets = shingle_sets(batch, similarity.words)
        digests = [
            xxh3_128_digest(shingles.tobytes()) if len(shingles) else None
            for shingles in sets
        ]
        return (
            list(map(len, sets)),
            digests,
            [
                row.tobytes()
                for row in minhash_signatures(sets, lsh_config.signature_length)
            ],
        )

    return with_computed_columns(
        texts, "n_shingles long, digest binary, signature binary", sketch_batch, "text"
    ).drop("text")


def _join_on_doc_id(df: DataFrame, lookup_table: DataFrame, salt_col: str) -> DataFrame:
    """Join wide rows to a narrow, materialized lookup table that has one row per ``doc_id``."""
    if lookup_table.count() <= _MAX_BROADCAST_IDS:
        return lookup(df, F.broadcast(lookup_table), ["doc_id"])
    return enrich(df, salt_col, [(lookup_table, ["doc_id"])])


def _select_candidate_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    candidate_ids = pairs.select(
        F.explode(F.array("left", "right")).alias("doc_id"),
        F.lit(True).alias("is_wanted"),
    )
    return (
        _join_on_doc_id(texts, stage_to_parquet(candidate_ids.distinct()), "text")
        .filter("is_wanted")
        .select("doc_id", "text")
        .distinct()
    )


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    pairs = stage_to_parquet(pairs.distinct()).withColumn(
        "pair", F.xxhash64("left", "right")
    )
    with_texts = enrich(
        pairs,
        "pair",
        [(texts.toDF(side, f"{side}_text"), [side]) for side in ("left", "right")],
    )
    checked = with_computed_columns(
        with_texts, "is_link boolean", similarity.holds, "left_text", "right_text"
    )
    return stage_to_parquet(checked.filter("is_link").select("left", "right"))


def _select_best_pairs(pairs: DataFrame) -> DataFrame:
    """Select each document's candidate pair with the greatest LSH forest depth."""
    doc_pairs = pairs.withColumn("doc_id", F.explode(F.array("left", "right")))
    best_pairs = doc_pairs.groupBy("doc_id").agg(
        F.max(F.struct("depth", "left", "right")).alias("pair")
    )
    return best_pairs.select("pair.left", "pair.right")


def _with_components(
    df: DataFrame, labels: DataFrame, salt_col: str, column_map: dict[str, str]
) -> DataFrame:
    """Add connected component labels. ``column_map`` maps each output column to the id column to look up."""
    labelled = enrich(
        df,
        salt_col,
        [
            (labels.toDF(id_col, output_col), [id_col])
            for output_col, id_col in column_map.items()
        ],
    )
    return labelled.withColumns(
        {
            output_col: F.coalesce(output_col, id_col)
            for output_col, id_col in column_map.items()
        }
    )


def _find_components(
    distinct_sets: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    lsh_config: LSHForestConfig,
) -> DataFrame:
    candidates = stage_to_parquet(find_candidate_pairs(distinct_sets, lsh_config))
    texts = stage_to_parquet(_select_candidate_texts(candidates, texts))
    pairs = candidates.filter("left < right")
    dense_docs = candidates.filter("left = right")
    dense_texts = texts.join(dense_docs, F.col("doc_id") == F.col("left"), "left_semi")
    dense_sets = with_computed_columns(
        dense_texts, "shingles array<long>", similarity.sets, "text"
    ).drop("text")
    prefix_index = build_prefix_index(stage_to_parquet(dense_sets), similarity.percent)

    edges = _verify_pairs(
        _select_best_pairs(pairs).union(find_leader_pairs(prefix_index)),
        texts,
        similarity,
    )
    labels = smallest_reachable(edges)

    unconnected_pairs = _with_components(
        pairs, labels, "depth", {"one": "left", "other": "right"}
    ).filter("one <> other")
    prefix_index = _with_components(
        prefix_index,
        labels,
        "doc_id",
        {"component": "doc_id", "leader_component": "leader"},
    )
    new_edges = _verify_pairs(
        unconnected_pairs.select("left", "right").union(
            find_unconnected_pairs(stage_to_parquet(prefix_index))
        ),
        texts,
        similarity,
    )
    return labels if new_edges.isEmpty() else smallest_reachable(edges.union(new_edges))


def near_duplicate_groups(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    lsh_config: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` (its group's smallest id) and ``kept`` flag.

    Full texts are compared after ASCII lowercasing. A null or blank text has no shingles and matches nothing.
    Duplicate rows each get a result, and different texts that share an id are treated as connected.
    A row with a null id only joins the group of an identical shingle set; otherwise it is kept with a null component.
    Other columns are ignored.
    """
    texts = documents.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    sketches = stage_to_parquet(
        _compute_sketches(repartition_if_small(texts), similarity, lsh_config)
    )
    dedup_aggs = F.min("doc_id").alias("doc_id"), F.first("signature").alias(
        "signature"
    )
    distinct_sets = stage_to_parquet(
        sketches.dropna().groupBy("digest").agg(*dedup_aggs)
    )
    labels = _find_components(distinct_sets, texts, similarity, lsh_config)

    canonical_ids = distinct_sets.select("digest", F.col("doc_id").alias("first"))
    rows = enrich(sketches.drop("signature"), "doc_id", [(canonical_ids, ["digest"])])
    rows = stage_to_parquet(
        rows.select(
            "doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first")
        )
    )
    grouped = _with_components(rows, labels, "doc_id", {"component_id": "first"}).drop(
        "first"
    )
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    similarity: SimilarityConfig = SimilarityConfig(),
    lsh_config: LSHForestConfig = LSHForestConfig(),
) -> DataFrame:
    """Keep the rows with each group's smallest id, deduplicated on id and text. All columns are preserved."""
    groups = near_duplicate_groups(documents, id_col, text_col, similarity, lsh_config)
    doc_status = groups.groupBy("doc_id").agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("rows")
    )
    duplicate_ids = stage_to_parquet(
        doc_status.filter("not kept or rows > 1").drop("rows")
    )
    rows = documents.select(
        F.col(id_col).alias("doc_id"),
        F.col(text_col).alias("text"),
        F.struct("*").alias("row"),
    )
    flagged = _join_on_doc_id(rows, duplicate_ids, "text")
    deduplicated = flagged.filter("kept").dropDuplicates(["doc_id", "text"])
    return flagged.filter("kept is null").unionByName(deduplicated).select("row.*")


def run_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents whose five-word shingles have a Jaccard similarity of at least 75%."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))
