import zlib
from collections import Counter, defaultdict
from math import log10

import numpy as np
import pytest

from tests.llm.support import generate_text, write_documents_table, split_words
from tests.support import collect_sorted_rows
from tillhouse.llm.hash_arrays import ShardedHashTable, assign_shards, write_shard
from tillhouse.llm.language_model import (
    load_ngram_model,
    run_score_documents,
    score_texts,
    train_ngram_model,
)
from tillhouse.llm.tallies import CountTable

START, END = "<start mark>", "<end mark>"
TRAINING_SEEDS = [*range(150), *range(40), *range(15), *range(7)]
TRAINING_TEXTS = [generate_text(n, 20 + n % 50) for n in TRAINING_SEEDS] + [
    None,
    "",
    "Ka KA",
]
UNSEEN_TEXTS = [
    generate_text(500, 80),
    "ka never seen ro",
    " ",
    generate_text(501, 30_000),
]


def tokens_of(text):
    return [*split_words(text), END]


class ReferenceKneserNey:
    def __init__(self, texts, order):
        self.order = order
        counts = Counter(gram for text in texts for gram in self.ngrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for ngram_order in range(order, 0, -1):
            n = Counter(counts.values())
            y = n[1] / (n[1] + 2 * n[2])
            self.discounts[ngram_order] = [0] + [
                k - (k + 1) * y * n[k + 1] / n[k] for k in (1, 2, 3)
            ]
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count
            counts = Counter(gram[1:] for gram in counts)
        self.sums = {
            context: (
                sum(token_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in token_counts.values()
                ),
            )
            for context, token_counts in self.followers.items()
        }

    def ngrams(self, text):
        tokens = [START] * (self.order - 1) + tokens_of(text)
        return list(zip(*(tokens[shift:] for shift in range(self.order))))

    def probability(self, gram):
        if not gram:
            return 1 / (len(self.followers[()]) + 1)
        if gram[:-1] not in self.sums:
            return self.probability(gram[1:])
        count, (total, discount_mass) = (
            self.followers[gram[:-1]].get(gram[-1], 0),
            self.sums[gram[:-1]],
        )
        return (
            count
            - self.discounts[len(gram)][min(count, 3)]
            + discount_mass * self.probability(gram[1:])
        ) / total


def create_texts_df(spark, texts):
    return spark.createDataFrame(
        [(n, text, "x") for n, text in enumerate(texts)],
        "n int, text string, score string",
    )


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_match_reference_kneser_ney(spark, tmp_path, order):
    train_ngram_model(
        create_texts_df(spark, TRAINING_TEXTS),
        str(tmp_path),
        order,
        tokens_per_shard=500,
    )
    model = load_ngram_model(spark, str(tmp_path))
    reference = ReferenceKneserNey(TRAINING_TEXTS, order)
    texts = TRAINING_TEXTS + UNSEEN_TEXTS
    scored_rows = sorted(score_texts(create_texts_df(spark, texts), model).collect())
    for text, row in zip(texts, scored_rows, strict=True):
        expected = sum(
            log10(reference.probability(gram)) for gram in reference.ngrams(text)
        )
        assert row.score == pytest.approx(expected, rel=1e-9)
        assert row.perplexity == pytest.approx(10 ** (-expected / len(tokens_of(text))))


@pytest.mark.parametrize("context", [(START, START), ("ka", "ka"), ("never", "ro")])
def test_reference_probabilities_sum_to_one(context):
    reference = ReferenceKneserNey(TRAINING_TEXTS, 3)
    assert sum(
        reference.probability((*context, word))
        for word in [*reference.followers[()], "unknown"]
    ) == pytest.approx(1)


def test_job_trains_on_training_fold_only(spark, tmp_path):
    texts = [
        f"{text} Own{n}" if text else text for n, text in enumerate(TRAINING_TEXTS)
    ]
    held_out = [zlib.crc32(str(n).encode()) % 10 == 0 for n in range(len(texts))]
    counts = Counter(
        token
        for text, is_held_out in zip(texts, held_out)
        if not is_held_out
        for token in tokens_of(text)
    )
    rows = collect_sorted_rows(
        run_score_documents(spark, write_documents_table(tmp_path, texts))
    )
    for n, (tokens, row) in enumerate(zip(map(tokens_of, texts), rows, strict=True)):
        unigram_score = sum(
            log10((counts[token] + 0.1) / (counts.total() + 0.1 * (len(counts) + 1)))
            for token in tokens
        )
        assert row[:5] == (
            n,
            held_out[n],
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
        )
        assert row[5] == pytest.approx(unigram_score, rel=1e-12)


@pytest.mark.parametrize("training", [[], [None], ["a a a a"] * 5])
def test_tiny_corpora_give_finite_scores(spark, tmp_path, training):
    model = train_ngram_model(create_texts_df(spark, training), str(tmp_path))
    assert all(
        -20 < score <= 0
        for (score,) in collect_sorted_rows(
            score_texts(create_texts_df(spark, ["a b", None]), model), "score"
        )
    )
    assert score_texts(create_texts_df(spark, []), model).collect() == []


@pytest.mark.parametrize("key_type", [np.uint32, np.uint64])
@pytest.mark.parametrize("size", [0, 1, 20_000])
def test_hash_table_returns_stored_values_and_zero_for_missing_keys(
    tmp_path, key_type, size
):
    hashes = np.random.default_rng(1).integers(0, 2**64, size + 500, np.uint64)
    values = np.where(
        np.arange(len(hashes)) < size, 1 + np.arange(len(hashes)) % 700, 0
    )
    for shard in range(3):
        indices = np.flatnonzero(assign_shards(hashes[:size], 3) == shard)
        write_shard(
            str(tmp_path),
            shard,
            hashes[indices],
            [values[indices], values[indices] << 40],
            key_type,
        )
    assert ShardedHashTable(str(tmp_path), 3, 2).lookup(hashes).tolist() == [
        [value, value << 40] for value in values
    ]


def test_count_table_round_trips_through_blocks():
    keys = np.random.default_rng(1).zipf(1.3, (2, 50_000)).astype(np.uint64)
    _, blocks = CountTable(keys, [np.ones(50_000, np.uint8)]).blocks(7)
    _, (columns, (counts,)) = CountTable.of_blocks(blocks * 2, 2, 1).summed()
    assert dict(zip(zip(*columns), counts)) == Counter(list(zip(*keys)) * 2)
