"""Paragraph-level change detection between two corpus snapshots, such as two crawls, using fingerprints.

Sketches are computed map-side and shuffled instead of the texts, which resolves documents with few or no changes.
Texts are shuffled only when sketch decoding (peeling) stalls, to retry with progressively larger sketches.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns, as_bytes, with_computed_columns
from tillhouse.llm.fingerprints import (
    FINGERPRINT_CELLS,
    SketchBatch,
    describe_changes,
    fingerprint_texts,
    paragraph_digests,
)
from tillhouse.operators.joins import enrich
from tillhouse.runtime import stage_to_parquet


def _pivot_versions(versions: DataFrame, value: Column) -> DataFrame:
    """Pivot ``value`` into ``old`` and ``new`` columns per id, with null where a snapshot lacks the id."""
    aggregations = [
        F.min_by(value, F.when(F.col("side") == side, F.col("text_hash"))).alias(side)
        for side in ("old", "new")
    ]
    return versions.groupBy("doc_id").agg(*aggregations)


def _compare_sketches(versions: DataFrame, num_cells: int) -> DataFrame:
    """Return the changes per id recoverable from sketches of this size, and whether decoding ``stalled``."""
    empty_sketch = F.lit(SketchBatch.of([set()], num_cells).fingerprints()[0])

    def build_sketches(texts: pa.Array) -> Columns:
        digest_sets = [paragraph_digests(text) for text in as_bytes(texts)]
        return SketchBatch.of(digest_sets, num_cells).fingerprints(), list(
            map(len, digest_sets)
        )

    def decode_changes(
        old: pa.Array, new: pa.Array, paragraph_counts: pa.Array
    ) -> Columns:
        stalled, *decoded = (
            SketchBatch.parse(old.to_pylist()) - SketchBatch.parse(new.to_pylist())
        ).peel()
        return (
            *describe_changes(paragraph_counts.fill_null(0).to_numpy(), *decoded),
            stalled,
        )

    sketches = with_computed_columns(
        versions, "fingerprint string, paragraphs long", build_sketches, "text"
    ).drop("text")
    pairs = _pivot_versions(sketches, F.struct("fingerprint", "paragraphs"))
    inputs = (
        F.coalesce("old.fingerprint", empty_sketch),
        F.coalesce("new.fingerprint", empty_sketch),
        "old.paragraphs",
    )
    schema = "removed array<long>, added array<long>, likeness double, stalled boolean"
    return with_computed_columns(pairs, schema, decode_changes, *inputs).drop(
        "old", "new"
    )


def compare_snapshots(
    old: DataFrame,
    new: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    num_cells: int = FINGERPRINT_CELLS,
) -> DataFrame:
    """Return one row per id in either snapshot: ``doc_id``, ``removed``, ``added``, ``likeness`` and ``cells``.

    See ``fingerprint_texts`` for the column definitions. Null texts and documents missing from a snapshot are
    treated as empty. Null is a valid id. Duplicate ids within a snapshot are deduplicated by keeping the text with
    the lowest hash. Two empty inputs produce no rows. Other columns are ignored.
    """

    def tag_snapshot(snapshot: DataFrame, side: str) -> DataFrame:
        return snapshot.select(
            id_col, F.lit(side), text_col, F.xxhash64(text_col)
        ).toDF("doc_id", "side", "text", "text_hash")

    versions = tag_snapshot(old, "old").union(tag_snapshot(new, "new"))
    diffs = stage_to_parquet(_compare_sketches(versions, num_cells))
    resolved = (
        diffs.filter("not stalled")
        .drop("stalled")
        .withColumn("cells", F.lit(num_cells).cast("long"))
    )

    stalled_ids = stage_to_parquet(diffs.filter("stalled").select("doc_id", "stalled"))
    texts = _pivot_versions(
        enrich(versions, "text_hash", [(stalled_ids, ["doc_id"])]).filter("stalled"),
        F.col("text"),
    )
    retried = fingerprint_texts(texts, "old", {"changes": "new"}, 2 * num_cells).select(
        "doc_id", "changes.*"
    )
    return resolved.unionByName(retried.drop("fingerprint"))
