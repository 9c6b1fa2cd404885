"""Test row numbering, running totals and group windows against plain Python, on one or many range partitions."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support import get_final_plan, create_df, collect_sorted_rows, settings
from tillhouse.operators.components import connected_components
from tillhouse.operators.groups import (
    forward_fill,
    number_within,
    with_aggregates,
    with_median,
)
from tillhouse.operators.joins import enrich, lookup
from tillhouse.operators.ordering import (
    number_by_sequence,
    number_rows,
    rank_descending,
    with_running_totals,
)

TYPES = {"id": "bigint", "group": "string", "value": "double"}


@pytest.fixture(params=["true", "false"], ids=["one range", "many ranges"])
def ranges(spark, request):
    with settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": request.param}
    ):
        yield


@pytest.fixture(scope="module")
def records():
    """Return records with dense, sparse and boundary IDs, skewed so that one group has a third of the rows."""
    rng = random.Random(3)
    ids = [
        *range(-40, 200),
        *rng.sample(range(10**3, 10**15), 200),
        -(2**63),
        2**63 - 1,
    ]
    rng.shuffle(ids)
    groups = ["hot"] * 8 + [None] * 4 + list("abcdefghijk") + [""]
    return [
        (
            key,
            rng.choice(groups),
            rng.choice([None, 1.0, 1.0, rng.random(), rng.random()]),
        )
        for key in ids
    ]


def group_records(records):
    groups = defaultdict(list)
    for record in sorted(records, key=lambda record: record[0]):
        groups[record[1]].append(record)
    return groups


def test_rows_are_numbered_without_gaps(spark, records, ranges):
    df = create_df(spark, TYPES, records)
    expected = [
        (key, row_number)
        for row_number, key in enumerate(sorted(key for key, *_ in records), 2**40)
    ]
    assert (
        collect_sorted_rows(number_rows(df, ["id"], "n", start=2**40), "id", "n")
        == expected
    )
    assert (
        collect_sorted_rows(number_by_sequence(df, "id", "n", start=2**40), "id", "n")
        == expected
    )


def test_per_group_sequences_are_numbered_consecutively_across_groups(
    spark, records, ranges
):
    sort_keys = [
        (group, key)
        for group in (None, "", "B", "a", "é")
        for key in sorted(key for key, *_ in records)
    ]
    df = create_df(
        spark, TYPES, [(key, group, None) for group, key in reversed(sort_keys)]
    )
    numbered_df = number_by_sequence(df, "id", "n", start=7, per=["group"])
    assert collect_sorted_rows(numbered_df, "n", "group", "id") == [
        (row_number, *sort_key) for row_number, sort_key in enumerate(sort_keys, 7)
    ]


def test_running_totals(spark, records, ranges):
    keys = sorted((key for key, *_ in records), reverse=True)
    totals_df = with_running_totals(
        create_df(spark, TYPES, records), [F.desc("id")], {"sum": F.pmod("id", 7)}
    )
    assert collect_sorted_rows(totals_df, "id", "sum") == sorted(
        zip(keys, accumulate(key % 7 for key in keys))
    )


def test_ties_share_a_rank_and_nulls_rank_last(spark, records, ranges):
    values = {key: -1 if value is None else value for key, _, value in records}
    expected = sorted(
        (key, 1 + sum(other > value for other in values.values()))
        for key, value in values.items()
    )
    assert (
        collect_sorted_rows(
            rank_descending(create_df(spark, TYPES, records), "value", "rank"),
            "id",
            "rank",
        )
        == expected
    )


@pytest.mark.parametrize(
    "limit", [1, 40, 1000], ids=["all large", "some large", "all small"]
)
class TestGroupsOfAnySize:
    def test_numbering(self, spark, records, ranges, limit):
        aggregates = {"size": F.count("*")}
        numbered_df = number_within(
            create_df(spark, TYPES, records), ["group"], ["id"], "n", aggregates, limit
        )
        groups = group_records(records).values()
        expected = sorted(
            (row[0], n, len(rows)) for rows in groups for n, row in enumerate(rows, 1)
        )
        assert collect_sorted_rows(numbered_df, "id", "n", "size") == expected

    def test_aggregates(self, spark, records, limit):
        result_df = with_aggregates(
            create_df(spark, TYPES, records), ["group"], {"first": F.min("id")}, limit
        )
        groups = group_records(records)
        assert collect_sorted_rows(result_df, "id", "first") == sorted(
            (key, groups[group][0][0]) for key, group, _ in records
        )

    def test_forward_fill(self, spark, records, limit):
        day_by_id = {key: key % 20 for key, *_ in records}
        prices = {
            (group, day_by_id[key]): (key, value)
            for key, group, value in records
            if value and key % 3 == 0
        }
        price_by_id = dict(prices.values())
        dated_rows = [
            (key, group, price_by_id.get(key), day_by_id[key])
            for key, group, _ in records
        ]

        def get_latest_price(group, as_of_day):
            return next(
                (
                    prices[group, day][1]
                    for day in range(as_of_day, -1, -1)
                    if (group, day) in prices
                ),
                None,
            )

        result_df = forward_fill(
            create_df(spark, TYPES | {"day": "int"}, dated_rows),
            ["group"],
            "day",
            "value",
            limit,
        )
        assert collect_sorted_rows(result_df, "id", "value") == sorted(
            (key, get_latest_price(group, day_by_id[key])) for key, group, _ in records
        )

    def test_medians(self, spark, records, ranges, limit):
        result_df = with_median(
            create_df(spark, TYPES, records), ["group"], "value", "median", limit
        )
        medians = {
            group: statistics.median(value for *_, value in rows if value is not None)
            for group, rows in group_records(records).items()
        }
        assert collect_sorted_rows(result_df, "id", "median") == sorted(
            (key, medians[group]) for key, group, _ in records
        )


def test_large_group_is_distributed_across_partitions(spark):
    df = spark.range(9000).withColumn("group", F.lit("hot"))
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = number_within(df, ["group"], ["id"], "n", max_window_rows=1000)
        partition_counts = (
            numbered_df.groupBy(F.spark_partition_id())
            .agg(F.count_distinct("n").alias("rows"))
            .collect()
        )
    assert max(partition.rows for partition in partition_counts) < 3000


def test_lookup_is_null_safe_and_keeps_unmatched_rows(spark):
    df = create_df(
        spark, {"id": "int", "key": "string"}, [(1, "a"), (2, None), (3, ""), (4, "b")]
    )
    lookup_df = create_df(
        spark, {"key": "string", "value": "int"}, [("a", 10), (None, 20), ("", 30)]
    )
    assert collect_sorted_rows(lookup(df, lookup_df, ["key"]), "id", "value") == [
        (1, 10),
        (2, 20),
        (3, 30),
        (4, None),
    ]


def test_lookup_on_aggregated_table_allows_aqe_skew_join(spark):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(0, 60_000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 > 0, F.col("id")).otherwise(0)
    )
    with settings(spark, skew_join_conf):
        assert "skew=true" in get_final_plan(
            lookup(df, df.groupBy("key").count(), ["key"])
        )


@pytest.mark.parametrize("broadcast_threshold", ["10m", "-1"])
def test_enrich_keeps_all_rows_and_distributes_skewed_key(spark, broadcast_threshold):
    df = spark.range(0, 9000, 1, 8).withColumn(
        "key", F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(1)
    )
    lookup_df = spark.range(8000).select(
        F.col("id").cast("int").alias("key"), (-F.col("id")).alias("value")
    )
    no_aqe_conf = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast_threshold,
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, no_aqe_conf):
        enriched_df = enrich(df, "id", [(lookup_df, ["key"])], hot_rows=100)
        enriched_rows = collect_sorted_rows(
            enriched_df.withColumn("task", F.spark_partition_id())
        )
    assert [row[:3] for row in enriched_rows] == [
        (n, key, -key if key < 8000 else None) for n, key in collect_sorted_rows(df)
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in enriched_rows).values()) < 2500
    )


def test_connected_components_of_long_chain_star_and_cycle(spark):
    chain_edges = [(n, n + 1) for n in range(300)]
    star_edges = [(1000, n) for n in range(1001, 1200)]
    cycle_edges = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    labels_df = connected_components(
        create_df(
            spark,
            {"left": "bigint", "right": "bigint"},
            chain_edges + star_edges + cycle_edges,
        )
    )
    components_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.max("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(components_df) == [
        (0, 300, 301),
        (1000, 1199, 200),
        (2000, 2002, 3),
    ]


def test_skewed_group_is_distributed_without_broadcast_or_aqe(spark):
    df = spark.range(0, 9000, 1, 8).withColumns(
        {"key": F.col("id") % 3 > 0, "day": F.lit(1), "x": F.col("id") / 2}
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        for result_df in (
            with_aggregates(df, ["key"], {"out": F.min("id")}, 100),
            number_within(df, ["key"], ["id"], "out", max_window_rows=100),
            with_median(df, ["key"], "x", "out", 100),
            forward_fill(
                df.withColumn("out", F.when(F.col("id") == 1, 5)),
                ["key"],
                "day",
                "out",
                100,
            ),
        ):
            partition_counts = Counter(
                partition_id
                for _, partition_id in result_df.select(
                    "out", F.spark_partition_id()
                ).collect()
            )
            assert (
                partition_counts.total() == 9000
                and max(partition_counts.values()) < 2900
            )


def test_ranking_distributes_large_tie_across_partitions(spark):
    df = spark.range(0, 9000, 1, 8).withColumn(
        "sales", F.when(F.col("id") % 3 == 0, F.col("id"))
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        ranked_rows = collect_sorted_rows(
            rank_descending(df, "sales", "rank", 100).select(
                "id", "rank", F.spark_partition_id()
            )
        )
    assert [rank for _, rank, _ in ranked_rows] == [
        3001 if n % 3 else 3000 - n // 3 for n in range(9000)
    ]
    assert (
        max(Counter(partition_id for *_, partition_id in ranked_rows).values()) < 2900
    )
