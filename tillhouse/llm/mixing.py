"""Mix sources to target weights using only DataFrame functions.

Each source's documents are randomly ordered, repeated once per epoch, and split into blocks of equal word
count. The source's target determines an exact block quota. A splitting tree distributes the quotas across shards,
and each shard takes its own range of the source's permuted blocks and randomizes their order. Only ids and sizes
are shuffled, and no step collects a whole source in one task.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import read_table
from tillhouse.llm.splitting_tree import split_quotas
from tillhouse.llm.words import word_count
from tillhouse.operators.joins import enrich
from tillhouse.operators.ordering import with_running_totals
from tillhouse.runtime import repartition_if_small, stage_to_parquet

WEIGHT_CYCLE = (3, 1, 2)


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``volume`` times the corpus word count, using each source at most ``max_epochs`` times."""

    volume: float = 1.5
    max_epochs: int = 2
    block_words: int = 2048
    shard_blocks: int = 4096
    seed: int = 1


class MixPlan(NamedTuple):
    """The DataFrames that describe a mix, with the following columns.

    sources     source, source_size, weight, target
    documents   row (a surrogate key that distinguishes duplicates), doc_id, text_hash, source, size, source_size, target
    spans       shard, position (of the block in the shard), block_offset, row, doc_id, epoch, word_start, words
    """

    sources: DataFrame
    documents: DataFrame
    spans: DataFrame


def cyclic_weights(cycle: Sequence[float] = WEIGHT_CYCLE) -> Column:
    """Return a weight expression that repeats ``cycle`` over the sources in code point order, nulls last."""
    return F.lit(list(cycle))[(F.col("source_rank") % len(cycle)).cast("int")]


def _compute_source_targets(
    doc_sizes: DataFrame, weight: Column, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's limit (water-filling).

    Sources saturate in order of their limit-to-weight ratio. Assuming that all sources before a given one are
    saturated gives a lower bound on the words per unit of weight, and the largest such bound is the exact value.
    """
    sources = stage_to_parquet(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    )
    size = F.col("source_size")
    limit = F.col("source_size") * config.max_epochs
    ranked = with_running_totals(
        sources,
        [F.asc_nulls_last("source")],
        {"source_rank": F.lit(1), "words_through": size},
    )
    weighted = ranked.withColumn("source_rank", F.col("source_rank") - 1)
    weighted = weighted.withColumn(
        "weight", F.greatest(weight.cast("double"), F.lit(0.0))
    )
    total_words, total_weight = weighted.agg(F.sum(size), F.sum("weight")).first()
    cumulative = with_running_totals(
        weighted.filter("weight > 0"),
        [limit / F.col("weight"), "source_rank"],
        {"full": limit, "used": F.col("weight")},
    )
    remaining_words = F.lit(total_words) * config.volume - (F.col("full") - limit)
    words_per_weight = cumulative.agg(
        F.max(remaining_words / (F.lit(total_weight) - F.col("used") + F.col("weight")))
    ).first()[0]
    return weighted.withColumn(
        "target",
        F.least(limit.cast("double"), F.col("weight") * (words_per_weight or 0.0)),
    )


def _compute_block_quotas(targets: DataFrame, config: MixConfig) -> DataFrame:
    """Add each source's rounded target (``words_wanted``), block count (``quota``) and global block offset (``first``)."""
    quotas = targets.withColumn("words_wanted", F.round("target").cast("long"))
    quotas = quotas.withColumn(
        "quota", F.ceil(F.col("words_wanted") / config.block_words)
    )
    cumulative = with_running_totals(quotas, ["source_rank"], {"first": F.col("quota")})
    return cumulative.withColumn("first", F.col("first") - F.col("quota"))


def _assign_document_offsets(
    doc_sizes: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Add each document's source statistics and its ``start`` word offset within the randomly ordered source."""
    random_key = F.xxhash64(F.lit(config.seed), "doc_id", "text_hash")
    sort_keys = [F.asc_nulls_last("source"), random_key, "doc_id", "text_hash"]
    ordered_docs = with_running_totals(
        doc_sizes, sort_keys, {"row": F.lit(1), "end": F.col("size")}
    )
    start = (
        F.col("end") - F.col("size") - (F.col("words_through") - F.col("source_size"))
    )
    return enrich(ordered_docs, "row", [(sources, ["source"])]).withColumn(
        "start", start
    )


def _split_into_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    doc_epochs = documents.withColumn(
        "epoch", F.explode(F.sequence(F.lit(0), F.lit(config.max_epochs - 1)))
    )
    start = F.col("start")
    end = F.col("end")
    block_start = F.col("block") * config.block_words
    selected = (
        doc_epochs.withColumn("start", start + F.col("epoch") * F.col("source_size"))
        .withColumn("end", F.least(start + F.col("size"), "words_wanted"))
        .filter(start < end)
    )
    blocks = F.sequence(
        F.floor(start / config.block_words), F.floor((end - 1) / config.block_words)
    )
    span_start = F.greatest(start, block_start)
    span_end = F.least(end, block_start + config.block_words)
    return selected.withColumn("block", F.explode(blocks)).select(
        "source_rank",
        (F.col("first") + F.col("block")).alias("block"),
        (span_start - block_start).alias("block_offset"),
        "row",
        "doc_id",
        "epoch",
        (span_start - start).alias("word_start"),
        (span_end - span_start).alias("words"),
    )


def _assign_blocks_to_shards(
    spans: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign each ``block`` a ``shard`` and a ``position`` within that shard."""
    total_blocks = sources.agg(F.sum("quota")).first()[0] or 0
    num_shards = max(1, math.ceil(total_blocks / config.shard_blocks))
    shard_quotas = stage_to_parquet(
        split_quotas(
            sources.select("first", "quota"), total_blocks, num_shards, config.seed
        )
    )
    slot_ids = F.sequence(F.col("first") + 1, F.col("first") + F.col("quota"))
    shard_slots = shard_quotas.select("shard", F.explode(slot_ids).alias("draw"))
    blocks = spans.filter("block_offset = 0").select("source_rank", "block")
    sort_keys = ["source_rank", F.xxhash64(F.lit(config.seed), "block"), "block"]
    permuted = with_running_totals(blocks, sort_keys, {"draw": F.lit(1)})
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64(F.lit(config.seed), "shard", "draw"), "draw"
    )
    return shard_slots.join(permuted, "draw").select(
        "block", "shard", (F.row_number().over(shard_window) - 1).alias("position")
    )


def plan_mix(
    documents: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> MixPlan:
    """Assign word spans to shards. ``weight`` is an expression over ``source``, ``source_rank`` and ``source_size``.

    Each source contributes its target rounded to a whole word, so at most one of its documents is truncated. Null
    is treated as a separate source; a null or negative weight counts as 0. Null and blank texts contribute no words.
    Rows with null ids and duplicate rows are treated as ordinary documents. The plan is deterministic for the given
    rows and seed, regardless of row order or partitioning. Other columns are ignored.
    """
    rows = repartition_if_small(
        documents.select(F.col(id_col), F.col(source_col), F.col(text_col)).toDF(
            "doc_id", "source", "text"
        )
    )
    text_stats = F.xxhash64("text").alias("text_hash"), word_count("text").alias("size")
    doc_sizes = stage_to_parquet(rows.select("doc_id", "source", *text_stats))
    sources = stage_to_parquet(
        _compute_block_quotas(
            _compute_source_targets(doc_sizes, weight, config), config
        )
    )
    doc_offsets = stage_to_parquet(_assign_document_offsets(doc_sizes, sources, config))
    spans = _split_into_blocks(doc_offsets, config)
    return MixPlan(
        sources.select("source", "source_size", "weight", "target"),
        doc_offsets.select(
            "row", "doc_id", "text_hash", "source", "size", "source_size", "target"
        ),
        _assign_blocks_to_shards(spans, sources, config)
        .join(spans, "block")
        .drop("block", "source_rank"),
    )


def _build_join_key(*columns: Column) -> Column:
    """Build a single string join key. Unlike a struct key, it lets a join reuse a preceding window's shuffle."""
    return F.to_json(F.array([column.cast("string") for column in columns])).alias(
        "key"
    )


def mix_documents(
    documents: DataFrame,
    weight: Column,
    config: MixConfig = MixConfig(),
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """Return each row, untruncated and with all columns, once per epoch in which the mix uses any of its words.

    Rows are ordered by their start position in the shards. Duplicates on id, text and source are all represented
    by the same input row.
    """
    plan = plan_mix(documents, weight, config, id_col, text_col, source_col)
    sort_keys = ["shard", "position", "block_offset"]
    join_keys = plan.documents.select(
        "row", _build_join_key(F.col("doc_id"), F.col("text_hash"), F.col("source"))
    )
    doc_starts = stage_to_parquet(
        plan.spans.filter("word_start = 0")
        .join(join_keys, "row")
        .select("key", *sort_keys)
    )
    keyed_docs = documents.select(
        _build_join_key(F.col(id_col), F.xxhash64(text_col), F.col(source_col)),
        F.struct("*").alias("document"),
    )
    duplicate_rank = F.row_number().over(Window.partitionBy("key").orderBy("key"))
    mixed = doc_starts.join(
        keyed_docs.withColumn("copy", duplicate_rank).filter("copy = 1"), "key"
    )
    return mixed.orderBy(*sort_keys).select("document.*")


def run_mix_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all sources with cyclic weights 3, 1, 2 and report the number of words used from each document."""
    plan = plan_mix(read_table(spark, data_dir, "documents"), cyclic_weights())
    words_used = plan.spans.groupBy("row").agg(F.sum("words").alias("taken"))
    return plan.documents.join(words_used, "row", "left").select(
        "doc_id",
        "size",
        "source_size",
        "target",
        F.coalesce("taken", F.lit(0)).alias("taken"),
        "source",
    )
