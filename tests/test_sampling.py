"""Test that samples have the expected size and stratum coverage, are unbiased, and are deterministic for a seed."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows, sample_data_dir
from tillhouse.operators.sampling import (
    dedup_keep_first,
    representative_sample,
    sample_exact,
    sample_per_stratum,
    unsampled_rows,
)
from tillhouse.plans.selection import (
    run_representative_sample,
    run_sample_exact,
    run_sample_per_stratum,
)
from tillhouse.schemas import FEED, STRATUM_COLUMNS
from tillhouse.sources.inputs import read_input


@pytest.fixture(scope="module")
def pairs(spark):
    """Return 1,000 strata of two rows each, plus 200 rows with a null stratum."""
    df = spark.range(2200).toDF("row_seq")
    return df.withColumn(
        "stratum", F.when(F.col("row_seq") < 2000, F.floor(F.col("row_seq") / 2))
    )


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data):
    return odd_data if request.param == "odd" else sample_data_dir(0.001)


def index_feed_by_row_seq(spark, data_dir):
    return {row.row_seq: row for row in read_input(spark, data_dir, FEED).collect()}


def stratum_of(row):
    return tuple(row[column] for column in STRATUM_COLUMNS)


def assert_rows_match_feed(sampled_rows, feed_by_seq):
    assert len({row.row_seq for row in sampled_rows}) == len(sampled_rows)
    for row in sampled_rows:
        assert all(
            row[column] == feed_by_seq[row.row_seq][column]
            for column in FEED.columns
            if column in row
        )


def test_dedup_keeps_entire_first_row_and_groups_null_keys(spark):
    schema = {"row_seq": "bigint", "key": "string", "note": "string"}
    df = create_df(
        spark,
        schema,
        [
            (5, "a", "late"),
            (1, "a", None),
            (4, None, "y"),
            (2, None, "x"),
            (3, "", "z"),
        ],
    )
    assert collect_sorted_rows(dedup_keep_first(df, ["key"], count_as="rows")) == [
        (1, "a", None, 2),
        (2, None, "x", 2),
        (3, "", "z", 1),
    ]


@pytest.mark.parametrize(
    "sample",
    [
        lambda df, seed: sample_per_stratum(df, ["stratum"], seed=seed),
        lambda df, seed: sample_exact(df, 500, seed),
        lambda df, seed: sample_exact(df, 1500, seed),
        lambda df, seed: representative_sample(df, ["stratum"], 1300, seed),
    ],
    ids=["per stratum", "few", "many", "representative"],
)
def test_sample_depends_on_seed_but_not_partitioning(pairs, sample):
    sampled_rows = collect_sorted_rows(sample(pairs.coalesce(1), 1))
    assert (
        collect_sorted_rows(
            sample(pairs.repartition(7).sortWithinPartitions(F.desc("row_seq")), 1)
        )
        == sampled_rows
    )
    assert collect_sorted_rows(sample(pairs, 2)) != sampled_rows


def test_sampling_is_uniform_within_stratum(pairs):
    sampled_rows = sample_per_stratum(pairs, ["stratum"]).collect()
    assert sorted(row.stratum for row in sampled_rows) == list(range(1000))
    assert 440 < sum(row.row_seq % 2 == 0 for row in sampled_rows) < 560


@pytest.mark.parametrize("n", [3, 1200])
def test_samples_up_to_n_rows_per_stratum(spark, n):
    df = spark.range(2002).select(
        F.col("id").alias("row_seq"), (F.col("id") < 2).alias("stratum")
    )
    sample_df = sample_per_stratum(df, ["stratum"], n=n, count_as="size")
    assert collect_sorted_rows(
        sample_df.groupBy("size").agg(F.count_distinct("row_seq"))
    ) == [(2, 2), (2000, n)]


@pytest.mark.parametrize(
    ("n", "size"), [(0, 0), (500, 500), (1500, 1500), (9000, 2200)]
)
def test_exact_sample_is_numbered_and_unbiased(pairs, n, size):
    sampled_rows = sample_exact(pairs, n).collect()
    assert sorted(row.draw_no for row in sampled_rows) == list(range(1, size + 1))
    assert len({row.row_seq for row in sampled_rows}) == size
    assert 0.42 * size <= sum(row.row_seq < 1100 for row in sampled_rows) <= 0.58 * size


def test_smaller_sample_is_prefix_of_larger_sample(pairs):
    assert collect_sorted_rows(sample_exact(pairs, 1500))[:500] == collect_sorted_rows(
        sample_exact(pairs, 500)
    )


def test_union_of_sampled_and_unsampled_rows_equals_input(pairs):
    sample_df = sample_exact(pairs, 300).drop("draw_no")
    assert collect_sorted_rows(
        sample_df.unionByName(unsampled_rows(pairs, sample_df))
    ) == collect_sorted_rows(pairs)


@pytest.mark.parametrize(
    ("floor", "top_ups"), [(10, 0), (1000, 0), (1600, 600), (9000, 1200)]
)
def test_sample_covers_all_strata_and_tops_up_from_available_rows(
    pairs, floor, top_ups
):
    sampled_rows = representative_sample(pairs, ["stratum"], floor).collect()
    assert sorted(row.stratum for row in sampled_rows if not row.is_top_up) == list(
        range(1000)
    )
    assert (
        len({row.row_seq for row in sampled_rows})
        == len(sampled_rows)
        == 1000 + top_ups
    )


def test_top_up_is_not_biased_toward_null_stratum_rows(pairs):
    sampled_rows = representative_sample(pairs, ["stratum"], 1300).collect()
    assert 30 <= sum(row.stratum is None for row in sampled_rows) <= 70


def test_minimum_sample_size_applies_per_group(pairs):
    df = pairs.withColumn(
        "file", F.when(F.col("row_seq") < 1900, "large").otherwise("small")
    )
    sample_df = representative_sample(df, ["stratum"], 120, per=["file"])
    assert collect_sorted_rows(sample_df.groupBy("file", "is_top_up").count()) == [
        ("large", False, 950),
        ("small", False, 50),
        ("small", True, 70),
    ]


def test_per_stratum_job(spark, data_dir):
    feed_by_seq = index_feed_by_row_seq(spark, data_dir)
    sampled_rows = run_sample_per_stratum(spark, data_dir).collect()
    stratum_sizes = Counter(
        stratum_of(row) for row in feed_by_seq.values() if None not in stratum_of(row)
    )
    assert sorted(
        (stratum_of(row), row.stratum_rows) for row in sampled_rows
    ) == sorted(stratum_sizes.items())
    assert_rows_match_feed(sampled_rows, feed_by_seq)


def test_exact_sample_job(spark, data_dir):
    sampled_rows = run_sample_exact(spark, data_dir).collect()
    assert sorted(row.draw_no for row in sampled_rows) == list(range(1, 501))
    assert_rows_match_feed(sampled_rows, index_feed_by_row_seq(spark, data_dir))


def test_representative_sample_job(spark, data_dir):
    feed_by_seq = index_feed_by_row_seq(spark, data_dir)
    sampled_rows = sorted(run_representative_sample(spark, data_dir).collect())
    strata = sorted(
        {stratum_of(row) for row in feed_by_seq.values() if None not in stratum_of(row)}
    )
    expected_size = max(500, (len(feed_by_seq) + 1) // 2, len(strata))
    assert [(row.sample_no, row.is_top_up) for row in sampled_rows] == [
        (n, n > len(strata)) for n in range(1, expected_size + 1)
    ]
    assert sorted(map(stratum_of, sampled_rows[: len(strata)])) == strata
    assert_rows_match_feed(sampled_rows, feed_by_seq)


def test_large_sample_is_unchanged_when_initial_threshold_is_too_low(
    spark, monkeypatch
):
    df = spark.range(9000).toDF("row_seq")
    expected = collect_sorted_rows(sample_exact(df, 2500))
    monkeypatch.setattr("tillhouse.operators.sampling._SPARE_DEVIATIONS", -30)
    assert (
        collect_sorted_rows(sample_exact(df, 2500)) == expected
        and len(expected) == 2500
    )
