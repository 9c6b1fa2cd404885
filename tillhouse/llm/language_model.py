"""An unpruned, interpolated modified Kneser-Ney word n-gram model (Chen and Goodman, 1998).

Texts are tokenized into ASCII-lowercased words followed by an end token. Initial contexts are padded with start tokens.

Counting takes one shuffle for the vocabulary and one per order, from highest to lowest. Each shard's task writes its
n-grams to a file of sorted hash arrays and emits two updates per n-gram to the next lower order: a continuation count
for its suffix and follower counts for its context. Shards are hash-partitioned on the full n-gram and their number
scales with the corpus, so frequent words and passages do not cause skew.

Scoring requires no shuffle. Workers memory-map the shard files and interpolate from the stored counts.
"""

import json
import math
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field, replace
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.arrays import hash_rows, narrowed, lengths_to_offsets, row_sums
from tillhouse.llm.batches import (
    Columns,
    map_batches,
    slice_batch,
    with_computed_columns,
)
from tillhouse.llm.corpus import in_fold, read_table
from tillhouse.llm.hash_arrays import ShardedHashTable, Shard, write_shard
from tillhouse.llm.storage import require_empty_folder
from tillhouse.llm.tallies import BLOCKS_SCHEMA, CountTable, reduce_shards
from tillhouse.llm.words import split_lowercase_words
from tillhouse.runtime import new_scratch_path, repartition_if_small
from tillhouse.sources.folders import Folder

TOKENS_PER_SHARD = 2**20

# Additive smoothing constant for the unigram baseline.
BASE_SMOOTHING = 0.1

# Discounts for counts 1, 2 and 3+, used when an order has too few n-grams to estimate them.
FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_METADATA_FILE = "model.json"

# Token ids. Id 0 is reserved for out-of-vocabulary tokens.
_START, _FIRST_WORD = 1, 2
_END_HASH = np.uint64(0)
_COUNT_SLICE_BYTES = 6 * 2**20
_TEXT_BYTES_PER_TOKEN = 16

# Layout of an n-gram's value row: its adjusted count, then (below the highest order) the total count of
# the n-grams that extend it and the number of those with count 1, 2 and 3+.
_COUNT = 0
_TOTAL = 1
_FOLLOWERS = slice(2, 5)
_WIDTH = 5


@dataclass(frozen=True)
class NGramModel:
    """Location and metadata of a stored model. ``discounts`` has one triple per order."""

    folder: str
    order: int
    vocabulary_shards: int
    shards: int = 0
    tokens: int = 0
    distinct_tokens: int = 0
    discounts: list[list[float]] = field(default_factory=list)
    empty_context: list[int] = field(default_factory=list)

    def table_folder(self, order: int) -> str:
        return f"{self.folder}/order-{order}" if order else f"{self.folder}/vocabulary"

    def width(self, order: int) -> int:
        return 1 if order == self.order else _WIDTH


@lru_cache(maxsize=16)
def _open_hash_table(folder: str, shards: int, width: int) -> ShardedHashTable:
    return ShardedHashTable(folder, shards, width)


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct token hashes, each token's index into them, and the token count per text."""
    words = split_lowercase_words(texts)
    indices = np.insert(words.indices, np.cumsum(words.counts), len(words.distinct))
    return np.append(words.distinct_hashes(), _END_HASH), indices, words.counts + 1


def _lookup_ids_and_counts(
    hashes: np.ndarray, model: NGramModel
) -> Iterable[np.ndarray]:
    """Look up the vocabulary id and training count of each token hash."""
    return map(
        narrowed,
        _open_hash_table(model.table_folder(0), model.vocabulary_shards, 2)
        .lookup(hash_rows([hashes]))
        .T,
    )


def _lag(
    values: np.ndarray, lengths: np.ndarray, fill_value: np.ndarray | int
) -> np.ndarray:
    """Return the previous token's value for each token, or ``fill_value`` at the start of a text."""
    shifted = np.roll(values, 1, axis=0)
    shifted[lengths_to_offsets(lengths)[:-1]] = fill_value
    return shifted


def _build_ngrams(ids: np.ndarray, lengths: np.ndarray, order: int) -> list[np.ndarray]:
    """Return the n-gram ending at each token, as one column of token ids per position."""
    columns = [ids]
    while len(columns) < order:
        columns.insert(0, _lag(columns[0], lengths, _START))
    return columns


def _iter_text_slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        texts
        for batch in batches
        for (texts,) in slice_batch(batch.columns, _COUNT_SLICE_BYTES)
    )


def _count_vocabulary(texts: DataFrame, model: NGramModel) -> tuple[int, int]:
    """Write each token's id and count, and return the total and distinct token counts."""
    shards = model.vocabulary_shards

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        buffer = empty_table = CountTable.of_blocks([], 1, 1)
        for hashes, indices, _ in map(_tokenize, _iter_text_slices(batches)):
            counts = np.bincount(indices)
            distinct, buffer = buffer.plus(
                CountTable([hashes[counts > 0]], [narrowed(counts[counts > 0])])
            ).summed()
            if len(distinct) > TOKENS_PER_SHARD:
                yield buffer.blocks(shards)
                buffer = empty_table
        yield buffer.blocks(shards)

    def merge_and_write(shard_id: int, blocks: Iterable[bytes]) -> Columns:
        hashes, (_, (counts,)) = CountTable.of_blocks(blocks, 1, 1).summed()
        # Assign small ids to frequent tokens so that n-gram blocks compress well.
        ranks = np.argsort(np.argsort(~counts, kind="stable"))
        write_shard(
            model.table_folder(0),
            shard_id,
            hashes,
            [_FIRST_WORD + ranks * shards + shard_id, counts],
            np.uint64,
        )
        return [int(counts.sum())], [len(counts)]

    stats = reduce_shards(
        map_batches(texts, BLOCKS_SCHEMA, count_partition),
        shards,
        "tokens long, distinct_tokens long",
        merge_and_write,
    )
    return stats.agg(F.sum("tokens"), F.sum("distinct_tokens")).first()


def _to_context_counts(counts: np.ndarray) -> list[np.ndarray]:
    """Convert n-gram counts into increments for their contexts' value rows."""
    return [
        np.zeros_like(counts),
        counts,
        *(np.minimum(counts, 3) == count for count in (1, 2, 3)),
    ]


def _write_ngram_order(blocks: DataFrame, order: int, model: NGramModel) -> DataFrame:
    """Aggregate and write the n-grams of one order, and return the count blocks for the next lower order."""

    def merge_and_write(shard_id: int, shard_blocks: Iterable[bytes]) -> Columns:
        hashes, (words, values) = CountTable.of_blocks(
            shard_blocks, order, model.width(order)
        ).summed()
        write_shard(model.table_folder(order), shard_id, hashes, values, np.uint32)
        if order == 1:
            return [], []
        # A run of start tokens only occurs as a context, so it adds nothing to its suffix's continuation count.
        suffix_counts = np.eye(_WIDTH, 1, dtype=np.uint8) * (values[_COUNT] > 0)
        return (
            CountTable(words[1:], suffix_counts)
            .plus(CountTable(words[:-1], _to_context_counts(values[_COUNT])))
            .blocks(model.shards)
        )

    return reduce_shards(blocks, model.shards, BLOCKS_SCHEMA, merge_and_write)


def _count_ngrams(texts: DataFrame, model: NGramModel) -> None:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for hashes, indices, lengths in map(_tokenize, _iter_text_slices(batches)):
            ids, _ = _lookup_ids_and_counts(hashes, model)
            ngrams = _build_ngrams(ids[indices], lengths, model.order)
            yield CountTable(ngrams, [np.ones(len(indices), np.uint8)]).blocks(
                model.shards
            )

    blocks = map_batches(texts, BLOCKS_SCHEMA, count_partition)
    for order in range(model.order, 0, -1):
        blocks = _write_ngram_order(blocks, order, model)
    blocks.write.format("noop").mode("append").save()


def _counts_of_counts(spark: SparkSession, model: NGramModel) -> list[list[int]]:
    """Return, for each order, the total count and the number of n-grams with count 1, 2, 3, 4 and 5+."""

    def summarize_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for file_id in (
            file_id for batch in batches for file_id in batch["id"].to_pylist()
        ):
            order = file_id % model.order + 1
            shard_id = file_id // model.order
            shard = Shard(model.table_folder(order), model.width(order), shard_id)
            counts, frequencies = (
                shard.values[:, _COUNT].astype(np.int64),
                shard.value_counts(),
            )
            yield [order], [counts @ frequencies], *(
                [frequencies[np.minimum(counts, 5) == count].sum()]
                for count in range(1, 6)
            )

    stat_cols = ["total", "ones", "twos", "threes", "fours", "more"]
    schema = ", ".join(f"{name} long" for name in ["size", *stat_cols])
    totals = (
        map_batches(spark.range(model.order * model.shards), schema, summarize_shards)
        .groupBy("size")
        .sum(*stat_cols)
    )
    return [list(row[1:]) for row in sorted(totals.collect())]


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate Chen and Goodman's discounts from the number of n-grams with count 1, 2, 3 and 4."""
    if n1 and n2 and n3 and n4:
        scale = n1 / (n1 + 2 * n2)
        discounts = [
            1 - 2 * scale * n2 / n1,
            2 - 3 * scale * n3 / n2,
            3 - 4 * scale * n4 / n3,
        ]
        if min(discounts) > 0:
            return discounts
    return list(FALLBACK_DISCOUNTS)


def train_ngram_model(
    documents: DataFrame,
    folder: str,
    order: int = 3,
    text: str = "text",
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> NGramModel:
    """Count all n-grams in each full text and write the model to ``folder``, which must be empty.

    A null or blank text contributes only the end token, and rows are not deduplicated. Empty input produces a
    model that treats every token as out-of-vocabulary, with probability 1. Other columns are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col(text).alias("text"))

    def get_shard_count(num_tokens: float) -> int:
        return max(
            spark.sparkContext.defaultParallelism,
            math.ceil(num_tokens / tokens_per_shard),
        )

    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    model = NGramModel(
        require_empty_folder(spark, folder),
        order,
        get_shard_count(total_bytes / _TEXT_BYTES_PER_TOKEN),
    )
    num_tokens, vocabulary_size = _count_vocabulary(repartition_if_small(texts), model)
    model = replace(
        model,
        shards=get_shard_count(num_tokens),
        tokens=num_tokens,
        distinct_tokens=vocabulary_size,
    )
    _count_ngrams(repartition_if_small(texts), model)

    stats_by_order = _counts_of_counts(spark, model)
    total, n1, n2, *n3_plus = stats_by_order[0]
    discounts = [estimate_discounts(*stats[1:5]) for stats in stats_by_order]
    model = replace(
        model, discounts=discounts, empty_context=[0, total, n1, n2, sum(n3_plus)]
    )
    Folder(spark, model.folder).publish_text(_METADATA_FILE, json.dumps(asdict(model)))
    return model


def load_ngram_model(spark: SparkSession, folder: str) -> NGramModel:
    model_folder = Folder(spark, folder)
    return NGramModel(
        **json.loads(model_folder.read_text(_METADATA_FILE))
        | {"folder": model_folder.path}
    )


def _log_probabilities(
    ids: np.ndarray, indices: np.ndarray, lengths: np.ndarray, model: NGramModel
) -> np.ndarray:
    """Return each token's log10 probability, interpolating from the lowest order to the highest.

    The base distribution is uniform over the vocabulary plus the out-of-vocabulary token.
    """
    columns = _build_ngrams(ids[indices], lengths, model.order)
    context = np.array([model.empty_context])
    probability = np.full(len(indices), 1 / (model.distinct_tokens + 1))
    for order, discounts in enumerate(model.discounts, 1):
        table = _open_hash_table(
            model.table_folder(order), model.shards, model.width(order)
        )
        values = (
            table.lookup(hash_rows(columns[-order:]))
            if order > 1
            else table.lookup(hash_rows([ids]))[indices]
        )
        counts = values[:, _COUNT]
        total = context[:, _TOTAL]
        mass = (
            counts
            - np.take([0, *discounts], counts, mode="clip")
            + context[:, _FOLLOWERS] @ discounts * probability
        )
        np.divide(mass, total, out=probability, where=total > 0)
        if order < model.order:
            context = _lag(
                values, lengths, table.lookup(hash_rows(np.full((order, 1), _START)))
            )
    return np.log10(probability)


def score_texts(
    documents: DataFrame, model: NGramModel, text: str = "text"
) -> DataFrame:
    """Add language model metrics for each full text, replacing existing columns with the same names.

    The columns are ``n_tokens``, ``n_known`` (in-vocabulary tokens), the log10 probabilities ``base_score``
    (unigram baseline) and ``score`` (n-gram model), and ``perplexity``. Null texts are treated as empty.
    Out-of-vocabulary words share one probability, so every score is finite. Duplicate rows are preserved.
    """

    def score_batch(texts: pa.Array) -> Columns:
        hashes, indices, lengths = _tokenize(texts)
        ids, counts = _lookup_ids_and_counts(hashes, model)
        base_log_probs = np.log10(
            (counts + BASE_SMOOTHING)
            / (model.tokens + BASE_SMOOTHING * (model.distinct_tokens + 1))
        )
        num_known = row_sums(counts[indices] > 0, lengths)
        base_scores = row_sums(base_log_probs[indices], lengths, float)
        scores = row_sums(
            _log_probabilities(ids, indices, lengths, model), lengths, float
        )
        return lengths, num_known, base_scores, scores, 10 ** (-scores / lengths)

    schema = "n_tokens long, n_known long, base_score double, score double, perplexity double"
    return with_computed_columns(documents, schema, score_batch, text)


def run_score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a trigram model on 90% of the documents and score every document."""
    documents = read_table(spark, data_dir, "documents")
    documents = documents.select(
        "doc_id", "text", in_fold("doc_id", 0, 10).alias("held_out")
    )
    model = train_ngram_model(
        documents.filter(~F.col("held_out")), new_scratch_path(spark, "ngrams")
    )
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(repartition_if_small(documents), model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )
