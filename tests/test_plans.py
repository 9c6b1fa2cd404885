"""Check physical plans for performance problems that run times on small tables would not reveal."""

import re

import pytest
from pyspark.sql import functions as F

from tests.support import (
    make_fact_row,
    get_final_plan,
    create_df,
    sample_data_dir,
    settings,
)
from tillhouse.marts.daily import daily_sales
from tillhouse.marts.market import compute_market_totals
from tillhouse.marts.product import product_analytics
from tillhouse.operators.dimensions import find_new_members
from tillhouse.operators.facts import join_dimensions, filter_new_inserts
from tillhouse.operators.ordering import number_by_sequence
from tillhouse.operators.sampling import (
    dedup_keep_first,
    sample_exact,
    sample_per_stratum,
)
from tillhouse.reports.markets import build_sales_cube
from tillhouse.reports.products import get_top_products
from tillhouse.schemas import FACTS, INSERTS, LOCATION, PRODUCT, STRATUM_COLUMNS
from tillhouse.sources.csv_files import find_line_errors, parse_lines, read_csv_lines
from tillhouse.sources.feed import FEED_PARSERS, read_feed, read_valid_sales
from tillhouse.sources.inputs import read_dimensions, read_inputs


@pytest.fixture
def data_dir(spark):
    with settings(
        spark,
        {
            "spark.sql.maxMetadataStringLength": "1000",
            "spark.sql.debug.maxToStringFields": "1000",
        },
    ):
        yield sample_data_dir(0.001)


def get_fact_scan_columns(df):
    """Return the set of columns read by each scan of the fact table."""
    schemas = re.findall(
        r"sales_transaction\.parquet.*ReadSchema: struct<(.*)>", get_final_plan(df)
    )
    return [set(re.findall(r"(\w+):", schema)) for schema in schemas]


def test_each_mart_scans_facts_once_with_column_pruning(spark, data_dir):
    facts_df, locations_df, products_df = read_inputs(
        spark, data_dir, FACTS, LOCATION, PRODUCT
    )
    common_columns = {"product_id", "units_sold", "total_sales"}
    assert get_fact_scan_columns(daily_sales(facts_df)) == [
        {"invoice_date", "total_sales"}
    ]
    assert get_fact_scan_columns(product_analytics(facts_df, products_df)) == [
        common_columns | {"invoice_date"}
    ]
    assert get_fact_scan_columns(
        compute_market_totals(facts_df, locations_df, products_df)
    ) == [common_columns | {"location_id"}]


def test_batch_with_min_and_max_ids_pushes_down_separate_ranges(spark, data_dir):
    [facts_df] = read_inputs(spark, data_dir, FACTS)
    min_id, max_id = facts_df.selectExpr(
        "min(transaction_id)", "max(transaction_id)"
    ).first()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        new_inserts_df = filter_new_inserts(
            create_df(
                spark,
                INSERTS,
                [
                    make_fact_row(min_id),
                    make_fact_row(max_id),
                    make_fact_row(max_id + 1),
                ],
            ),
            facts_df,
        )
        plan = get_final_plan(new_inserts_df)
    assert [row.transaction_id for row in new_inserts_df.collect()] == [max_id + 1]
    assert get_fact_scan_columns(new_inserts_df) == [{"transaction_id"}]
    bounds = re.findall(r"ThanOrEqual\(transaction_id,(\d+)\)", plan)
    assert list(map(int, bounds)) == [min_id, min_id, max_id, max_id + 1]
    assert not re.search(
        "Aggregate|hashpartitioning", plan[plan.index("BroadcastExchange") :]
    )


def test_dimensions_are_broadcast_only_within_the_threshold(spark, data_dir):
    [facts_df], dimensions = read_inputs(spark, data_dir, FACTS), read_dimensions(
        spark, data_dir
    )
    assert "Exchange hashpartitioning" not in get_final_plan(
        join_dimensions(facts_df, dimensions)
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10"}):
        assert "Broadcast" not in get_final_plan(join_dimensions(facts_df, dimensions))


def test_rows_are_deduplicated_before_joining_existing_keys(spark, data_dir):
    facts_df, inserts_df, products_df = read_inputs(
        spark, data_dir, FACTS, INSERTS, PRODUCT
    )
    for new_keys_df in (
        find_new_members(products_df, read_feed(spark, data_dir), PRODUCT),
        filter_new_inserts(inserts_df, facts_df),
    ):
        plan = get_final_plan(new_keys_df)
        assert plan.index("Join") < plan.index("Aggregate")


def test_filters_do_not_duplicate_parsing_expressions(spark, data_dir):
    assert get_final_plan(read_valid_sales(spark, data_dir)).count("RLIKE") == len(
        FEED_PARSERS
    )
    assert (
        get_final_plan(
            find_line_errors(parse_lines(read_csv_lines(spark, data_dir)))
        ).count("regexp_extract_all")
        == 1
    )


def test_dedup_sampling_and_top_n_reduce_rows_before_shuffle(spark, data_dir):
    feed_df = read_feed(spark, data_dir)
    assert "partial_min_by" in get_final_plan(
        dedup_keep_first(feed_df, STRATUM_COLUMNS)
    )
    assert "TakeOrderedAndProject" in get_final_plan(sample_exact(feed_df, 500))
    top_products_df = get_top_products(
        *read_inputs(spark, data_dir, FACTS, PRODUCT, LOCATION)
    )
    for result_df in (
        sample_per_stratum(feed_df, STRATUM_COLUMNS, n=500),
        top_products_df,
    ):
        assert re.search(r"WindowGroupLimit .* Partial", get_final_plan(result_df))


def test_row_numbering_is_pruned_when_selecting_keys_for_skew_detection(
    spark, data_dir
):
    numbered_df = number_by_sequence(read_feed(spark, data_dir), "row_seq", "n")
    assert "Exchange" not in get_final_plan(numbered_df.select("product_name"))


def test_sales_cube_partition_count_scales_with_fact_count(spark):
    def get_partition_count(num_facts):
        single_fact_df = create_df(spark, FACTS, [make_fact_row(1)])
        facts_df = single_fact_df.withColumn(
            "product_id", F.explode(F.sequence(F.lit(1), F.lit(num_facts)))
        )
        cube_df = build_sales_cube(
            facts_df.withColumn("product_id", F.col("product_id") % 1000),
            create_df(spark, LOCATION, []),
        )
        plan = get_final_plan(cube_df)
        assert [(row.fact_count, row.product_count) for row in cube_df.collect()] == [
            (num_facts, 1000)
        ] * 8
        [num_partitions] = re.findall(
            r"hashpartitioning\(product_id#\w+, (\d+)\), REPARTITION_BY_NUM", plan
        )
        return int(num_partitions)

    assert get_partition_count(1_001_000) >= get_partition_count(1000) + 8
