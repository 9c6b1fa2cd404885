"""Tests that compare models with reference solutions and check their accuracy on held-out facts."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    connect_duckdb,
    make_fact_row,
    create_df,
    collect_sorted_rows,
    sample_data_dir,
    settings,
)
from tillhouse.models.forecast import forecast_daily_sales, run_forecast_daily_sales
from tillhouse.models.imputation import (
    SALES_METHODS,
    impute_sales_method,
    predict_operating_margin,
    run_impute_sales_method,
    run_predict_operating_margin,
)
from tillhouse.models.pricing import (
    _solve_conjugate_gradient,
    run_state_price_levels,
    estimate_state_price_levels,
)
from tillhouse.models.recommendations import (
    _join_top_ranked_products,
    assign_peer_groups,
    count_retailer_product_sales,
    recommend_products,
    run_recommend_products,
)
from tillhouse.models.segments import FEATURES, run_segment_retailers, segment_retailers
from tillhouse.schemas import FACTS, LOCATION, PRODUCT, RETAILER
from tillhouse.sources.inputs import read_input, read_inputs

FORECAST_START = date(2023, 12, 4)
TRAIN_BEFORE = date(2023, 10, 1)


def query(data_dir, sql):
    return connect_duckdb(data_dir).sql(sql).fetchall()


def overwrite_from_date(facts, day, **values):
    is_before_cutoff = F.col("invoice_date").cast("date") < day
    return facts.withColumns(
        {
            name: F.when(is_before_cutoff, F.col(name)).otherwise(value)
            for name, value in values.items()
        }
    )


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_forecast_beats_seasonal_naive_baseline(spark, scale):
    daily_totals = query(
        sample_data_dir(scale),
        """SELECT region, invoice_date::DATE, sum(total_sales)
           FROM sales_transaction JOIN dim_location USING (location_id) GROUP BY ALL""",
    )
    sales = defaultdict(
        int, {(region, day): total or 0 for region, day, total in daily_totals}
    )
    regions = {
        region
        for region, day, _ in daily_totals
        if region is not None and day and day < FORECAST_START
    }
    forecasts = collect_sorted_rows(
        run_forecast_daily_sales(spark, sample_data_dir(scale))
    )
    days = [FORECAST_START + timedelta(n) for n in range(28)]
    assert [row[:3] for row in forecasts] == sorted(
        (region, day, sales[region, day]) for region in regions for day in days
    )

    def get_baseline_date(day):
        return FORECAST_START + timedelta((day - FORECAST_START).days % 7 - 7)

    naive_error = sum(
        abs(actual - sales[region, get_baseline_date(day)])
        for region, day, actual, _ in forecasts
    )
    assert sum(
        abs(float(actual) - forecast) for *_, actual, forecast in forecasts
    ) < 0.9 * float(naive_error)


def test_forecast_learns_weekly_seasonality(spark):
    days = [FORECAST_START - timedelta(n) for n in range(1, 71)]
    facts = [
        make_fact_row(0, invoice_date=str(day), total_sales=100 * day.weekday())
        for day in days
    ]
    locations = create_df(spark, LOCATION, [(1, "East", "Maine", "Bangor")])
    for row in forecast_daily_sales(
        create_df(spark, FACTS, facts), locations, FORECAST_START
    ).collect():
        assert row.forecast_sales == pytest.approx(100 * row.sale_date.weekday())


def test_forecast_handles_sparse_facts_without_data_leakage(spark, odd_data):
    facts, locations = read_inputs(spark, odd_data, FACTS, LOCATION)
    forecasts = [
        collect_sorted_rows(
            forecast_daily_sales(df, locations, FORECAST_START).drop("actual_sales")
        )
        for df in (facts, overwrite_from_date(facts, FORECAST_START, total_sales=10**6))
    ]
    assert forecasts[0] == forecasts[1]
    assert all(0 <= forecast < float("inf") for *_, forecast in forecasts[0])


def test_price_levels_match_closed_form_ridge_solution(spark, odd_data):
    for data_dir in (sample_data_dir(0.01), odd_data):
        facts = connect_duckdb(data_dir).sql("""
            SELECT product_id, region || '/' || state AS state, ln(total_sales::DOUBLE / units_sold) AS y
            FROM sales_transaction JOIN dim_location USING (location_id)
            WHERE units_sold > 0 AND total_sales > 0
        """)
        facts = facts.df().dropna()
        state_dummies = pd.get_dummies(facts["state"], dtype=float)
        design_matrix = np.hstack(
            [state_dummies, pd.get_dummies(facts["product_id"], dtype=float)]
        )
        ridge_penalty = np.diag(
            np.arange(design_matrix.shape[1]) < state_dummies.shape[1]
        )
        effects = np.linalg.solve(
            design_matrix.T @ design_matrix + ridge_penalty,
            design_matrix.T @ facts["y"],
        )

        price_levels = {
            f"{row.region}/{row.state}": row
            for row in run_state_price_levels(spark, data_dir).collect()
        }
        assert {
            state: row.fact_count for state, row in price_levels.items()
        } == Counter(facts["state"])
        price_indexes = {state: row.price_index for state, row in price_levels.items()}
        assert price_indexes == pytest.approx(
            dict(zip(state_dummies.columns, 100 * np.exp(effects))), rel=1e-8
        )


def test_margin_model_beats_mean_baseline_on_held_out_facts(spark):
    data_dir = sample_data_dir(0.01)
    training_clause = f"FROM sales_transaction WHERE invoice_date < '{TRAIN_BEFORE}'"
    [(training_mean,)] = query(
        data_dir, f"SELECT avg(operating_margin) {training_clause}"
    )
    predictions = np.array(
        collect_sorted_rows(run_predict_operating_margin(spark, data_dir).dropna()),
        dtype=float,
    )
    assert np.linalg.norm(
        predictions[:, 1] - predictions[:, 2]
    ) < 0.55 * np.linalg.norm(predictions[:, 1] - training_mean)


def test_sales_method_model_beats_majority_class_baseline_and_is_calibrated(spark):
    predictions = run_impute_sales_method(spark, sample_data_dir(0.01)).collect()
    labelled = [row for row in predictions if row.sales_method in SALES_METHODS]
    accuracy = np.mean([row.predicted_method == row.sales_method for row in labelled])
    assert (
        accuracy
        > max(Counter(row.sales_method for row in labelled).values()) / len(labelled)
        + 0.35
    )
    assert np.mean([row.confidence for row in labelled]) == pytest.approx(
        accuracy, abs=0.05
    )


@pytest.mark.parametrize(
    ("predict", "label", "is_labelled", "other_label", "bounds"),
    [
        (
            predict_operating_margin,
            "operating_margin",
            "operating_margin IS NOT NULL",
            9,
            (-1000, 1000),
        ),
        (
            impute_sales_method,
            "sales_method",
            f"sales_method IN {SALES_METHODS}",
            "Outlet",
            (1 / 3, 1),
        ),
    ],
)
def test_predicts_all_non_training_facts_without_label_leakage(
    spark, odd_data, predict, label, is_labelled, other_label, bounds
):
    facts = read_input(spark, odd_data, FACTS)
    predictions = collect_sorted_rows(predict(facts, TRAIN_BEFORE).drop(label))
    is_training = f"invoice_date < '{TRAIN_BEFORE}' AND {is_labelled}"
    non_training_ids = query(
        odd_data,
        f"SELECT transaction_id FROM sales_transaction WHERE ({is_training}) IS NOT TRUE",
    )
    assert [row[:1] for row in predictions] == sorted(non_training_ids)
    assert all(bounds[0] <= row[-1] <= bounds[1] for row in predictions)

    relabelled = overwrite_from_date(
        facts, TRAIN_BEFORE, operating_profit=1, **{label: other_label}
    )
    assert (
        collect_sorted_rows(
            predict(relabelled.repartition(5), TRAIN_BEFORE).drop(label)
        )
        == predictions
    )


@pytest.mark.parametrize("scale", [0.01, 0.1])
def test_segmentation_converges_to_compact_clusters(spark, scale):
    expected_features = query(
        sample_data_dir(scale),
        """SELECT retailer_entry_id, avg((sales_method IS NOT DISTINCT FROM 'Online')::INT),
               avg((sales_method IS NOT DISTINCT FROM 'Outlet')::INT), avg(ln(units_sold)), avg(operating_margin)
           FROM sales_transaction JOIN dim_retailer USING (retailer_entry_id)
           WHERE units_sold > 0 AND operating_margin IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    result = np.array(
        collect_sorted_rows(run_segment_retailers(spark, sample_data_dir(scale)))
    )
    assert result[:, :-1] == pytest.approx(np.array(expected_features))

    points = result[:, 1:-1] / result[:, 1:-1].std(axis=0)
    segments = result[:, -1].astype(int)
    centroids = np.array(
        [points[segments == segment].mean(axis=0) for segment in range(4)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert np.mean(squared_distances.argmin(axis=1) == segments) >= 0.98
    assert ((points - centroids[segments]) ** 2).sum() <= 0.25 * len(points) * len(
        FEATURES
    )


@pytest.mark.parametrize(
    ("methods", "kinds"), [(["Online"] * 3, 1), (["Online", "Online", None], 2)]
)
def test_retailers_with_identical_features_share_a_segment(spark, methods, kinds):
    facts = create_df(
        spark,
        FACTS,
        [
            make_fact_row(n, retailer_entry_id=n, sales_method=method)
            for n, method in enumerate(methods)
        ],
    )
    result = segment_retailers(
        facts, create_df(spark, RETAILER, [(n, n, "a") for n in range(3)])
    )
    segments = [segment for *_, segment in collect_sorted_rows(result)]
    assert segments[0] == segments[1] and len(set(segments)) == kinds


def test_recommendations_beat_popularity_baseline_on_held_out_products(spark):
    facts, retailers, products = read_inputs(
        spark, sample_data_dir(0.01), FACTS, RETAILER, PRODUCT
    )
    is_held_out = F.pmod(F.xxhash64("retailer_entry_id", "product_id"), 5) == 0
    training_pairs, held_out_pairs = (
        set(
            collect_sorted_rows(
                count_retailer_product_sales(
                    facts.where(split_filter), retailers, products
                ).drop("sales")
            )
        )
        for split_filter in (~is_held_out, is_held_out)
    )
    recommendations = recommend_products(facts.where(~is_held_out), retailers, products)
    hits = held_out_pairs & set(
        collect_sorted_rows(recommendations, "retailer_entry_id", "product_id")
    )

    popular_products = [
        product
        for product, _ in Counter(
            product for _, product in sorted(training_pairs)
        ).most_common()
    ]
    baseline_hit_count = sum(
        len(
            held_out_pairs.intersection(
                [
                    (retailer, product)
                    for product in popular_products
                    if (retailer, product) not in training_pairs
                ][:10]
            )
        )
        for retailer in {retailer for retailer, _ in training_pairs}
    )
    assert len(hits) > 1.5 * baseline_hit_count


def test_recommendations_match_brute_force_scoring(spark):
    tables = read_inputs(spark, sample_data_dir(0.01), FACTS, RETAILER, PRODUCT)
    sales_counts = count_retailer_product_sales(*tables)
    products_by_retailer = defaultdict(set)
    retailers_by_group = defaultdict(list)
    for retailer, product, _ in sales_counts.collect():
        products_by_retailer[retailer].add(product)
    groups_by_retailer = {
        row.retailer_entry_id: row.groups
        for row in assign_peer_groups(sales_counts, groupings=3).collect()
    }
    for retailer, peer_groups in groups_by_retailer.items():
        for group in peer_groups:
            retailers_by_group[group].append(retailer)
    seller_counts = {
        group: Counter(item for peer in peers for item in products_by_retailer[peer])
        for group, peers in retailers_by_group.items()
    }

    def get_top_unsold_products(retailer):
        def score(product):
            return max(
                seller_counts[group][product] / (len(retailers_by_group[group]) + 2)
                for group in groups_by_retailer[retailer]
            )

        return sorted(
            set().union(*products_by_retailer.values())
            - products_by_retailer[retailer],
            key=lambda product: (-score(product), product),
        )[:5]

    expected = sorted(
        (retailer, *ranked_product)
        for retailer in products_by_retailer
        for ranked_product in enumerate(get_top_unsold_products(retailer), 1)
    )
    assert (
        collect_sorted_rows(
            recommend_products(*tables, n=5, groupings=3),
            "retailer_entry_id",
            "rank",
            "product_id",
        )
        == expected
    )


def test_recommends_up_to_ten_unsold_products_per_retailer(spark, odd_data):
    sold_pairs = set(
        collect_sorted_rows(
            count_retailer_product_sales(
                *read_inputs(spark, odd_data, FACTS, RETAILER, PRODUCT)
            ).drop("sales")
        )
    )
    recommendations_by_retailer = defaultdict(list)
    for row in run_recommend_products(spark, odd_data).orderBy("rank").collect():
        recommendations_by_retailer[row.retailer_entry_id].append(row)
    for retailer in {retailer for retailer, _ in sold_pairs}:
        unsold_products = {
            product
            for _, product in sold_pairs
            if (retailer, product) not in sold_pairs
        }
        rows = recommendations_by_retailer[retailer]
        assert [row.rank for row in rows] == list(
            range(1, min(10, len(unsold_products)) + 1)
        )
        assert len(unsold_products.intersection(row.product_id for row in rows)) == len(
            rows
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_forecast_captures_yearly_seasonal_peak(spark):
    sales_by_lag = {
        lag_days: 300 if 336 < lag_days <= 364 else 100 for lag_days in range(1, 450)
    }
    facts = [
        make_fact_row(
            0,
            invoice_date=str(FORECAST_START - timedelta(lag_days)),
            total_sales=sales_by_lag[lag_days],
        )
        for lag_days in sales_by_lag
    ]
    locations = create_df(spark, LOCATION, [(1, "East", "Maine", "Bangor")])
    for row in forecast_daily_sales(
        create_df(spark, FACTS, facts), locations, FORECAST_START
    ).collect():
        assert row.forecast_sales == pytest.approx(300)


def test_price_levels_handle_high_state_cardinality(spark):
    locations = spark.range(120_000).selectExpr(
        "id AS location_id", "'East' AS region", "string(id) AS state"
    )
    fact_exprs = (
        "id AS location_id",
        "1L AS product_id",
        "1 AS units_sold",
        "decimal(if(id % 2 = 0, 1, 16)) AS total_sales",
    )
    price_levels = estimate_state_price_levels(
        spark.range(110_000).selectExpr(*fact_exprs), locations
    )
    assert collect_sorted_rows(
        price_levels.groupBy(F.round("price_index", 6)).count()
    ) == [(50, 55_000), (200, 55_000)]


@pytest.mark.parametrize("image", ["double('nan')", "0", "rand(1) - 0.5"])
def test_solver_raises_when_convergence_stalls(spark, monkeypatch, image):
    monkeypatch.setattr("tillhouse.models.pricing._PATIENCE", 1)
    linear_system = spark.range(9).selectExpr(
        "double(id * id) AS target", "1D AS diagonal"
    )
    with pytest.raises(ArithmeticError, match="stalled"):
        _solve_conjugate_gradient(
            linear_system,
            lambda vectors: vectors.withColumn("image", F.expr(image)),
            1e-10,
        )


def test_top_products_join_spreads_skewed_key_across_partitions(spark):
    retailer_groups = spark.range(0, 40_000, 1, 8).selectExpr(
        "id AS retailer_entry_id", "1L AS depth", "0L AS group"
    )
    product_rankings = spark.range(1, 4).selectExpr(
        "0L AS group", "id AS product_id", "id AS place"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        rows_per_partition = Counter(
            _join_top_ranked_products(product_rankings, retailer_groups)
            .select("product_id", F.spark_partition_id())
            .collect()
        )
    assert (
        rows_per_partition.total() == 40_000
        and max(rows_per_partition.values()) < 13_000
    )
