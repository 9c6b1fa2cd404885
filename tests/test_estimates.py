"""Tests that estimates stay within their error bounds and that raking matches a row-level reference."""

import math

import pytest

from tests.support import connect_duckdb, collect_sorted_rows, sample_data_dir
from tillhouse.definitions import get_sql_definition
from tillhouse.quality.sample_bias import RAKING_MARGINS, run_rake_sample_weights
from tillhouse.reports.estimates import (
    estimate_market_share,
    run_approx_market_reach,
    run_approx_sale_quantiles,
    run_estimate_market_share,
)
from tillhouse.schemas import FACTS, LOCATION, STRATUM_COLUMNS
from tillhouse.sources.inputs import read_inputs


@pytest.fixture(params=["sample", "odd"])
def data_dir(request, odd_data):
    return odd_data if request.param == "odd" else sample_data_dir(0.1)


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        WITH facts AS (
            SELECT *, date_trunc('month', invoice_date)::DATE AS month
            FROM sales_transaction JOIN dim_location USING (location_id))
        SELECT cell.region, cell.month, count(*) FILTER (facts.month = cell.month),
            count(DISTINCT product_id) FILTER (facts.month = cell.month),
            count(DISTINCT retailer_entry_id) FILTER (facts.month = cell.month),
            count(DISTINCT product_id), count(DISTINCT retailer_entry_id)
        FROM (SELECT DISTINCT region, month FROM facts) AS cell
        JOIN facts ON facts.region IS NOT DISTINCT FROM cell.region
            AND facts.month BETWEEN cell.month - INTERVAL 11 MONTH AND cell.month
        GROUP BY ALL
    """)
    exact_counts = {row[:3]: row[3:] for row in exact.fetchall()}
    estimates = {
        row[:3]: row[3:] for row in run_approx_market_reach(spark, data_dir).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    for group_key, estimate in estimates.items():
        assert estimate == pytest.approx(exact_counts[group_key], rel=0.05, abs=2)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT region, sales_method, count(*), list(total_sales)
        FROM sales_transaction JOIN dim_location USING (location_id)
        WHERE total_sales IS NOT NULL GROUP BY ALL
    """)
    amounts_by_group = {row[:3]: row[3] for row in exact.fetchall()}
    estimates = {
        row[:3]: row[3:] for row in run_approx_sale_quantiles(spark, data_dir).collect()
    }
    assert estimates.keys() == amounts_by_group.keys()
    for group_key, amounts in amounts_by_group.items():
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates[group_key]):
            assert estimate in amounts
            assert (
                sum(amount <= estimate for amount in amounts)
                >= (quantile - 0.002) * len(amounts) - 1
            )
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.002) * len(amounts) + 1
            )


def test_sampled_market_share_is_within_tolerance_and_deterministic(spark, data_dir):
    exact = connect_duckdb(data_dir).sql("""
        SELECT region, count(transaction_id), coalesce(sum(total_sales), 0), coalesce(sum(total_sales ^ 2), 0)
        FROM sales_transaction FULL JOIN dim_location USING (location_id) GROUP BY ALL
    """)
    stats_by_region = {row[0]: row[1:] for row in exact.fetchall()}
    estimates = collect_sorted_rows(run_estimate_market_share(spark, data_dir))
    assert {row[0] for row in estimates} == stats_by_region.keys()
    for region, sample_size, estimated_sales, _ in estimates:
        fact_count, exact_sales, sum_of_squares = stats_by_region[region]
        assert abs(sample_size - fact_count / 10) <= 2 * math.sqrt(fact_count)
        assert abs(estimated_sales - exact_sales) <= 18 * math.sqrt(sum_of_squares)
    assert sum(row[3] for row in estimates) == pytest.approx(100)

    fact_count, locations = read_inputs(spark, data_dir, FACTS, LOCATION)
    assert (
        collect_sorted_rows(estimate_market_share(fact_count.repartition(7), locations))
        == estimates
    )


def test_raking_matches_row_level_reference(spark, data_dir):
    population = (
        connect_duckdb(data_dir)
        .sql(get_sql_definition("valid_sales"))
        .select("*, coalesce(strftime(invoice_date, '%Y-%m'), 'undated') AS sale_month")
        .df()
        .dropna(subset=list(STRATUM_COLUMNS))
    )
    sample = (
        population.sort_values("row_seq")
        .drop_duplicates(list(STRATUM_COLUMNS))
        .assign(weight=1.0)
    )
    for margin in RAKING_MARGINS * 10:
        targets = sample[margin].map(population[margin].value_counts())
        sample["weight"] *= targets / sample.groupby(margin)["weight"].transform("sum")

    weights = dict(
        collect_sorted_rows(
            run_rake_sample_weights(spark, data_dir), "row_seq", "weight"
        )
    )
    assert weights == pytest.approx(
        dict(zip(sample["row_seq"], sample["weight"])), rel=1e-9
    )
