"""Length-bucketed batching under a token budget, with bucket boundaries that minimize padding.

The length histogram has at most ``max_length`` rows regardless of corpus size, and dynamic programming over it
selects the bucket boundaries. Sequences are then sorted by bucket and numbered in parallel ranges, and the row
number determines the batch. A bucket that holds most of the corpus therefore causes no partition skew.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import lengths_to_offsets
from tillhouse.llm.corpus import read_table
from tillhouse.llm.words import word_count
from tillhouse.operators.ordering import number_rows
from tillhouse.runtime import repartition_if_small, stage_to_parquet


@dataclass(frozen=True)
class BatchingConfig:
    """Batching limits: ``max_length`` tokens per sequence and ``token_budget`` per batch, including padding."""

    max_length: int = 4096
    token_budget: int = 65_536
    buckets: int = 16
    seed: int = 1

    def __post_init__(self):
        if not 0 < self.max_length <= self.token_budget or self.buckets < 1:
            raise ValueError(
                "A batch must have room for the longest sequence, and there must be a bucket."
            )


def optimal_boundaries(
    lengths: np.ndarray, counts: np.ndarray, max_buckets: int
) -> np.ndarray:
    """Select up to ``max_buckets`` bucket boundaries from the ascending ``lengths`` to minimize padding.

    Uses the divide-and-conquer DP optimization: the optimal start of the last bucket is non-decreasing in its
    end, so each layer of the table takes O(n log n) steps.
    """
    cum_counts = lengths_to_offsets(counts)
    num_lengths = len(lengths)
    min_costs = np.concatenate([[0], lengths]) * cum_counts
    backpointers = []
    for _ in range(min(max_buckets, num_lengths) - 1):
        next_costs = np.zeros_like(min_costs)
        starts = np.zeros(num_lengths + 1, np.int64)
        stack = [(1, num_lengths, 0, num_lengths)]
        while stack:
            low, high, min_start, max_start = stack.pop()
            if low <= high:
                end = (low + high) // 2
                candidates = slice(min_start, min(max_start + 1, end))
                costs = min_costs[candidates] + lengths[end - 1] * (
                    cum_counts[end] - cum_counts[candidates]
                )
                starts[end], next_costs[end] = min_start + costs.argmin(), costs.min()
                stack += [
                    (low, end - 1, min_start, starts[end]),
                    (end + 1, high, starts[end], max_start),
                ]
        min_costs = next_costs
        backpointers.append(starts)
    ends = [num_lengths]
    for starts in reversed(backpointers):
        ends.append(starts[ends[-1]])
    return lengths[[end - 1 for end in reversed(ends) if end]]


def _split_into_sequences(documents: DataFrame, max_length: int) -> DataFrame:
    chunk_indices = F.sequence(F.lit(0), F.expr(f"(length - 1) div {max_length}"))
    start = F.col("piece") * max_length
    return (
        documents.filter("length > 0")
        .withColumn("piece", F.explode(chunk_indices))
        .select(
            "doc_id",
            start.alias("token_start"),
            F.least(F.col("length") - start, F.lit(max_length)).alias("n_tokens"),
        )
    )


def pack_batches(
    documents: DataFrame,
    length: Column | str,
    config: BatchingConfig = BatchingConfig(),
    id_col: str = "doc_id",
) -> DataFrame:
    """Return one row per sequence: doc_id, token_start, n_tokens, bucket, padded_length, batch_id and slot.

    Documents longer than ``max_length`` are split so that every token is in exactly one sequence. Documents with
    a null or zero length are dropped. Each bucket is shuffled using the seed, and only its last batch may be
    partial. Null ids and duplicate rows are kept. Ties between boundaries resolve to the lower ones. Other
    columns are ignored.
    """
    length = F.col(length) if isinstance(length, str) else length
    doc_lengths = stage_to_parquet(
        documents.select(
            F.col(id_col).alias("doc_id"), length.cast("long").alias("length")
        )
    )
    sequences = _split_into_sequences(doc_lengths, config.max_length)
    histogram = sorted(sequences.groupBy("n_tokens").count().collect()) or [
        (config.max_length, 0)
    ]
    lengths, counts = np.array(histogram).T

    boundaries = optimal_boundaries(lengths, counts, config.buckets)
    bucket_sizes = np.diff(
        lengths_to_offsets(counts)[np.searchsorted(lengths, boundaries) + 1], prepend=0
    )
    batch_sizes = config.token_budget // boundaries

    def lookup_by_bucket(values: np.ndarray) -> Column:
        return F.lit(values.tolist())[F.col("bucket")].cast("long")

    bucket = F.size(
        F.filter(
            F.lit(boundaries.tolist()), lambda boundary: boundary < F.col("n_tokens")
        )
    )
    sort_keys = [
        "bucket",
        F.xxhash64(F.lit(config.seed), *sequences.columns),
        *sequences.columns,
    ]
    numbered = number_rows(
        sequences.withColumn("bucket", bucket), sort_keys, "number", start=0
    )
    rank = F.col("number") - lookup_by_bucket(lengths_to_offsets(bucket_sizes))
    batch_offset = lookup_by_bucket(lengths_to_offsets(-(-bucket_sizes // batch_sizes)))
    return numbered.select(
        *sequences.columns,
        "bucket",
        lookup_by_bucket(boundaries).alias("padded_length"),
        (batch_offset + F.floor(rank / lookup_by_bucket(batch_sizes))).alias(
            "batch_id"
        ),
        (rank % lookup_by_bucket(batch_sizes)).alias("slot"),
    )


def pack_words(
    documents: DataFrame, config: BatchingConfig = BatchingConfig()
) -> DataFrame:
    """Run ``pack_batches`` using each document's word count plus one end-of-document token as its length."""
    return pack_batches(
        repartition_if_small(documents.select("doc_id", "text")),
        word_count("text") + 1,
        config,
    )


def run_pack_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into length-bucketed batches."""
    return pack_words(read_table(spark, data_dir, "documents"))
