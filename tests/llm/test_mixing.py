from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.support import generate_text, write_documents_table, split_words
from tests.support import get_final_plan, settings
from tillhouse.llm.mixing import (
    MixConfig,
    cyclic_weights,
    mix_documents,
    plan_mix,
    run_mix_sources,
)
from tillhouse.llm.splitting_tree import sample_hypergeometric, split_quotas

SMALL_MIX_CONFIG = MixConfig(block_words=16, shard_blocks=20)
SOURCES = ["b"] * 60 + ["B"] * 4 + ["é"] * 20 + [None] * 15 + ["a"] * 30 + ["empty"]
TEXTS = [generate_text(n, 1 + n * 7 % 40) for n in range(126)] + [
    None,
    " ",
    generate_text(0, 3000),
    "",
]


def reference_source_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights, capped = {
        source: (3, 1, 2)[rank % 3] for rank, source in enumerate(sorted_sources)
    }, {}
    while True:
        scale = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[s] for s in sizes if s not in capped
        )
        newly_capped = {
            s: 2 * sizes[s]
            for s in sizes
            if s not in capped and scale * weights[s] > 2 * sizes[s]
        }
        if not newly_capped:
            return {source: scale * weights[source] for source in sizes} | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def documents(spark):
    rows = [
        (n, text, source, "x")
        for n, (text, source) in enumerate(zip(TEXTS, SOURCES, strict=True))
    ]
    rows += [rows[0], rows[0], (None, "no id here", "a", "x")]
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, size string"
    )


@pytest.fixture(scope="module")
def mix(spark, documents):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        return [
            df.collect()
            for df in plan_mix(documents, cyclic_weights(), SMALL_MIX_CONFIG)
        ]


def test_job_meets_redistributed_source_targets(spark, tmp_path):
    sizes, sampled_words = Counter(), Counter()
    for text, source in zip(TEXTS, SOURCES):
        sizes[source] += len(split_words(text))
    targets = reference_source_targets(sizes)
    rows = sorted(
        run_mix_sources(
            spark, write_documents_table(tmp_path, TEXTS, source=SOURCES)
        ).collect()
    )
    for row, text, source in zip(rows, TEXTS, SOURCES, strict=True):
        assert (row["size"], row.source_size) == (len(split_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source])
            and 0 <= row.taken <= 2 * row["size"]
        )
        sampled_words[source] += row.taken
    assert all(abs(sampled_words[source] - targets[source]) <= 0.5 for source in sizes)


def test_shards_are_balanced_and_blocks_are_full(mix):
    blocks = defaultdict(list)
    for span in mix[2]:
        blocks[span.shard, span.position] += range(
            span.block_offset, span.block_offset + span.words
        )
    assert all(
        sorted(offsets) == list(range(len(offsets))) for offsets in blocks.values()
    )
    assert sum(
        len(offsets) != SMALL_MIX_CONFIG.block_words for offsets in blocks.values()
    ) <= len(set(SOURCES))
    sizes = Counter(shard for shard, _ in blocks)
    assert set(blocks) == {
        (shard, position)
        for shard in range(len(sizes))
        for position in range(sizes[shard])
    }
    assert (
        max(sizes.values()) - min(sizes.values()) <= 1
        and max(sizes.values()) <= SMALL_MIX_CONFIG.shard_blocks
    )


def test_samples_words_without_replacement_per_epoch(mix):
    sources, documents, spans = mix
    sizes = {document.row: document["size"] for document in documents}
    words = [
        (span.row, span.epoch, span.word_start + n)
        for span in spans
        for n in range(span.words)
    ]
    assert len(sizes) == len(TEXTS) + 3
    assert (
        len(words)
        == len(set(words))
        == sum(int(source.target + 0.5) for source in sources)
    )
    assert all(
        word_index < sizes[row_id] and epoch < 2 for row_id, epoch, word_index in words
    )


def test_mix_plan_is_independent_of_partitioning(documents, mix):
    assert Counter(
        plan_mix(
            documents.repartition(3), cyclic_weights(), SMALL_MIX_CONFIG
        ).spans.collect()
    ) == Counter(mix[2])


def test_mixed_documents_preserve_rows_and_match_sample_counts(documents, mix):
    with settings(
        documents.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        mixed_df = mix_documents(documents, cyclic_weights(), SMALL_MIX_CONFIG)
        assert get_final_plan(mixed_df).count("Exchange hashpartitioning") == 2
    mixed_rows = mixed_df.collect()
    assert set(mixed_rows) <= set(documents.collect())
    assert Counter(row.doc_id for row in mixed_rows) == Counter(
        span.doc_id for span in mix[2] if not span.word_start
    )


def test_source_with_null_weight_has_zero_target(documents):
    sources = plan_mix(documents, F.when(F.col("source") == "B", 1)).sources.collect()
    assert all(
        row.target == (2 * row.source_size if row.source == "B" else 0)
        for row in sources
    )


def test_no_documents(spark, tmp_path):
    assert (
        run_mix_sources(spark, write_documents_table(tmp_path, [], source=[])).collect()
        == []
    )


def test_samples_follow_hypergeometric_distribution(spark):
    sample_col = sample_hypergeometric(
        *(F.lit(n).cast("long") for n in (41, 12, 20)), F.col("id")
    )
    observed = dict(spark.range(40_000).groupBy(sample_col).count().collect())
    for count in range(13):
        expected = 40_000 * comb(12, count) * comb(29, 20 - count) / comb(41, 20)
        assert abs(observed.get(count, 0) - expected) <= 4 * expected**0.5 + 1


def test_split_quotas_preserves_marginals_and_matches_random_shuffle_variance(spark):
    quotas = [(0, 30_000), (30_000, 0), (30_000, 7), (30_007, 69_994)]
    num_shards = 100
    splits = split_quotas(
        spark.createDataFrame(quotas, "first long, quota long"), 100_001, num_shards, 1
    ).collect()
    assert sorted(
        item
        for split in splits
        for item in range(split.first, split.first + split.quota)
    ) == list(range(100_001))
    shard_sizes = np.bincount(
        [split.shard for split in splits], [split.quota for split in splits]
    )
    assert shard_sizes.tolist() == [1001] + [1000] * 99
    quota_stddev = np.std([split.quota for split in splits if split.first < 30_000])
    assert quota_stddev == pytest.approx((1000 * 0.3 * 0.7) ** 0.5, rel=0.25)
