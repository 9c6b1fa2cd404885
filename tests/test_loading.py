"""Tests for warehouse state after successful, failed, interrupted and repeated loads."""

from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import (
    HEADER,
    csv_lines,
    make_fact_row,
    make_feed_row,
    create_df,
    collect_sorted_rows,
)
from tillhouse.marts.daily import DAILY_SALES, daily_sales
from tillhouse.marts.product import PRODUCT_ANALYTICS, product_analytics
from tillhouse.marts.refresh import refresh_marts
from tillhouse.marts.upkeep import (
    DAILY_SUMMARY,
    LIFECYCLE_TRACKER,
    PRODUCT_MART,
    STAGE_TRANSITIONS,
    apply_inserts,
    start_upkeep,
)
from tillhouse.operators.facts import filter_new_inserts
from tillhouse.operators.integrity import (
    IntegrityError,
    check_integrity,
    require_valid_keys,
)
from tillhouse.plans import deliveries
from tillhouse.plans.appending import REJECTED_INSERTS, append_valid_inserts
from tillhouse.plans.csv_loading import (
    FILE_LEDGER,
    LINE_PROBLEMS,
    load_csv_folder,
    load_csv_lines,
)
from tillhouse.plans.loading import (
    FULL_LOAD,
    QUARANTINE,
    LoadOptions,
    MalformedFeedError,
    dry_run,
    load_random_sample,
    load_sales,
)
from tillhouse.plans.members import (
    insert_new_members,
    merge_duplicate_members,
    reprice_products,
)
from tillhouse.quality.values import STAGED_FEED, quarantine_feed
from tillhouse.schemas import (
    CSV_LINES,
    DIMENSIONS,
    FACTS,
    FEED,
    INSERTS,
    LOCATION,
    PRODUCT,
    RETAILER,
    FACTS_WITH_LINEAGE,
)
from tillhouse.sources.feed import read_valid_sales
from tillhouse.sources.inputs import read_input
from tillhouse.sources.warehouse import ConcurrentChangeError, Warehouse


@pytest.fixture
def stocked(spark, odd_data):
    return Warehouse.scratch(spark, odd_data)


def collect_dimension_rows(warehouse):
    return [collect_sorted_rows(warehouse.read(dimension)) for dimension in DIMENSIONS]


def collect_dimension_members(warehouse):
    return {
        (dimension.name, *row)
        for dimension in DIMENSIONS
        for row in collect_sorted_rows(
            warehouse.read(dimension), dimension.id_column, *dimension.natural_key
        )
    }


def violations(warehouse):
    check_results = check_integrity(
        warehouse.dimensions(), {FACTS.name: warehouse.read(FACTS)}
    )
    return collect_sorted_rows(
        check_results.filter("violations > 0"), "column_name", "violations"
    )


@pytest.mark.parametrize(
    ("options", "expected"),
    [
        (LoadOptions(min_rows=1), [6, 5, 4, 2, 1]),
        (LoadOptions(min_rows=3), [6, 5, 4, 3, 2]),
        (LoadOptions(dedup=False, min_rows=4), [6, 5, 5, 4, 3]),
        (LoadOptions(sample=False), [6, 5, 4, 4, 3]),
        (FULL_LOAD, [6, 5, 5, 5, 4]),
    ],
)
def test_dry_run_reports_row_counts_per_stage(spark, warehouse, options, expected):
    rows = [
        make_feed_row(1),
        make_feed_row(2),
        make_feed_row(3, product_name="Without a city", city=None),
        make_feed_row(4, sales_method=None),
        make_feed_row(5, sales_method=None, product_name="Another"),
        make_feed_row(6, units_sold="N/A"),
    ]
    counts = dict(
        collect_sorted_rows(
            dry_run(create_df(spark, FEED, rows), warehouse.dimensions(), options)
        )
    )
    assert [
        counts[stage] for stage in ("read", "valid", "deduplicated", "sampled", "facts")
    ] == expected


def test_load_preserves_existing_rows_and_matches_dry_run(spark, odd_data, stocked):
    feed = read_input(spark, odd_data, FEED)
    facts_before = collect_sorted_rows(stocked.read(FACTS))
    members_before = collect_dimension_members(stocked)
    violations_before = violations(stocked)
    dry_run_audit = collect_sorted_rows(dry_run(feed, stocked.dimensions()))
    report = load_sales(feed, stocked)

    assert collect_sorted_rows(report.audit) == dry_run_audit
    assert collect_sorted_rows(
        stocked.read(FACTS)
    ) == facts_before + collect_sorted_rows(report.facts, *FACTS.columns)
    assert members_before < collect_dimension_members(stocked)
    assert len(collect_dimension_members(stocked) - members_before) == sum(
        count for stage, count in dry_run_audit if stage.startswith("new_")
    )
    assert violations(stocked) == violations_before


def test_malformed_rows_are_quarantined_before_stratified_sampling(spark, warehouse):
    rows = [
        make_feed_row(1, total_sales="N/A"),
        make_feed_row(2, total_sales="N/A"),
        make_feed_row(3),
        make_feed_row(4),
    ]
    assert collect_sorted_rows(
        load_sales(create_df(spark, FEED, rows), warehouse).facts, "row_seq"
    ) == [(3,)]
    assert collect_sorted_rows(warehouse.read(QUARANTINE)) == collect_sorted_rows(
        create_df(spark, FEED, rows[:2])
    )


def test_strict_load_fails_before_any_write(spark, warehouse):
    feed = create_df(
        spark, FEED, [make_feed_row(1), make_feed_row(2, invoice_date="31/02/2021")]
    )
    with pytest.raises(MalformedFeedError, match="invoice_date of row 2"):
        load_sales(feed, warehouse, LoadOptions(strict=True))
    assert warehouse.version == 1 and warehouse.unused_folders() == []


def test_sample_top_up_stops_at_min_rows(spark, warehouse):
    rows = [
        make_feed_row(n, product_name=f"P{n}", retailer_id=n, sales_method=None)
        for n in range(1, 40)
    ]
    report = load_sales(
        create_df(spark, FEED, [*rows, make_feed_row(99)]),
        warehouse,
        LoadOptions(min_rows=10),
    )
    audit = dict(collect_sorted_rows(report.audit))
    assert (audit["sampled"], audit["new_products"], audit["new_retailers"]) == (
        10,
        10,
        40,
    )
    assert collect_sorted_rows(report.facts, "transaction_id", "row_seq")[0] == (1, 99)


def test_new_facts_reference_highest_id_for_duplicate_natural_key(spark, warehouse):
    warehouse.append(
        PRODUCT, create_df(spark, PRODUCT, [(1, "Cap", "1"), (9, "Cap", "2")])
    )
    feed = create_df(
        spark,
        FEED,
        [make_feed_row(1), make_feed_row(2, product_name="Hat", retailer_name=None)],
    )
    facts = load_sales(feed, warehouse, FULL_LOAD).facts
    assert collect_sorted_rows(
        facts, "transaction_id", "product_id", "retailer_entry_id"
    ) == [(1, 9, 1), (2, 10, None)]
    assert collect_sorted_rows(warehouse.read(PRODUCT)) == [
        (1, "Cap", 1),
        (9, "Cap", 10),
        (10, "Hat", 10),
    ]


def test_integrity_error_lists_invalid_key_columns(spark, warehouse):
    null_foreign_keys = {"retailer_entry_id": None, "location_id": None}
    facts = create_df(
        spark,
        FACTS,
        [
            make_fact_row(1, product_id=99, **null_foreign_keys),
            make_fact_row(1, product_id=None, **null_foreign_keys),
        ],
    )
    with pytest.raises(IntegrityError, match="1 in transaction_id, 1 in product_id$"):
        require_valid_keys(facts, warehouse.dimensions())


def test_rejected_file_writes_only_rejection_details(spark, warehouse):
    record = "Acme,101,5/1/2021,East,Maine,Portland,Cap,$10,2,$20,$6,30%,Online"
    lines = create_df(
        spark,
        CSV_LINES,
        csv_lines({"bad.csv": [HEADER, record, record.replace("$20", "N/A")]}),
    )
    with pytest.raises(MalformedFeedError, match="bad.csv: malformed"):
        load_csv_lines(lines, warehouse, LoadOptions(strict=True))
    assert warehouse.version == 1

    load_csv_lines(lines, warehouse)
    assert (
        warehouse.read(FACTS).isEmpty()
        and collect_dimension_members(warehouse) == set()
    )
    assert collect_sorted_rows(warehouse.read(FILE_LEDGER)) == [
        ("bad.csv", "malformed", 2, 0, 1, 3)
    ]
    assert collect_sorted_rows(warehouse.read(LINE_PROBLEMS)) == [
        ("bad.csv", 3, "malformed", "total_sales")
    ]


def test_restart_after_failed_fact_write_loads_exactly_once(
    spark, odd_data, warehouse, monkeypatch
):
    feed = read_input(spark, odd_data, FEED)
    baseline = Warehouse.scratch(spark)
    deliveries.load_new_deliveries(feed, baseline)

    def raise_os_error(*_):
        raise OSError("made-up failure")

    deliveries.load_new_deliveries(feed.filter("source_file = 'b.csv'"), warehouse)
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr("tillhouse.plans.loading.require_valid_keys", raise_os_error)
        deliveries.load_new_deliveries(feed, warehouse)
    assert collect_sorted_rows(
        deliveries.build_delivery_report(warehouse), "source_file"
    ) == [("b.csv",)]
    assert violations(warehouse) == []
    dimensions_at_failure = collect_dimension_rows(warehouse)

    restarted = Warehouse.open(spark, warehouse.location)
    deliveries.load_new_deliveries(feed, restarted)
    assert collect_dimension_rows(restarted) == dimensions_at_failure
    assert collect_sorted_rows(
        deliveries.build_delivery_report(restarted)
    ) == collect_sorted_rows(deliveries.build_delivery_report(baseline))
    assert collect_sorted_rows(
        restarted.read(PRODUCT).drop("product_id")
    ) == collect_sorted_rows(baseline.read(PRODUCT).drop("product_id"))

    version = restarted.version
    deliveries.load_new_deliveries(feed, restarted)
    assert restarted.version == version


def test_concurrent_runs_cannot_load_a_delivery_twice(spark, warehouse, monkeypatch):
    feed = create_df(spark, FEED, [make_feed_row(1)])
    original_publish = deliveries.publish_members

    def publish_after_concurrent_load(*args):
        monkeypatch.undo()
        deliveries.load_new_deliveries(feed, Warehouse.open(spark, warehouse.location))
        return original_publish(*args)

    monkeypatch.setattr(deliveries, "publish_members", publish_after_concurrent_load)
    with pytest.raises(ConcurrentChangeError):
        deliveries.load_new_deliveries(feed, warehouse)
    assert warehouse.read(FACTS).count() == 1


def test_dimension_upserts_are_persisted_and_idempotent(spark, odd_data, stocked):
    feed = read_input(spark, odd_data, FEED)
    sales = read_valid_sales(spark, odd_data)

    def upsert_all():
        return [
            collect_sorted_rows(
                insert_new_members(stocked, feed, RETAILER).drop("is_new")
            ),
            collect_sorted_rows(reprice_products(stocked, sales).drop("outcome")),
            collect_sorted_rows(
                insert_new_members(stocked, feed, LOCATION).drop("is_new")
            ),
        ]

    assert (
        upsert_all()
        == collect_dimension_rows(stocked)
        == upsert_all()
        == collect_dimension_rows(stocked)
    )


def test_merging_duplicate_members_creates_no_orphans_and_is_idempotent(stocked):
    start_upkeep(stocked, PRODUCT_MART)
    id_columns = [dimension.id_column for dimension in DIMENSIONS]
    measures_before = collect_sorted_rows(
        stocked.read(FACTS_WITH_LINEAGE).drop(*id_columns)
    )
    violations_before = violations(stocked)

    merged = merge_duplicate_members(stocked)
    assert collect_sorted_rows(stocked.read(FACTS)) == collect_sorted_rows(
        merged, *FACTS.columns
    )
    assert (
        collect_sorted_rows(stocked.read(FACTS_WITH_LINEAGE).drop(*id_columns))
        == measures_before
    )
    assert violations(stocked) == violations_before
    for dimension, dimension_df in stocked.dimensions().items():
        natural_keys = collect_sorted_rows(
            dimension_df.select(*dimension.natural_key).dropna()
        )
        assert len(natural_keys) == len(set(natural_keys))
    rebuilt_mart = product_analytics(stocked.read(FACTS), stocked.read(PRODUCT))
    assert collect_sorted_rows(stocked.read(PRODUCT_ANALYTICS)) == collect_sorted_rows(
        rebuilt_mart
    )
    assert merge_duplicate_members(stocked).filter("is_moved").isEmpty()


def test_validated_append_stores_accepted_and_rejected_rows(spark, odd_data, stocked):
    inserts = read_input(spark, odd_data, INSERTS)
    facts_before = stocked.read(FACTS)
    outcomes = append_valid_inserts(stocked, inserts)
    accepted = inserts.join(
        outcomes.filter("outcome = 'appended'"), "transaction_id", "left_semi"
    ).distinct()
    rows_after = collect_sorted_rows(stocked.read(FACTS))
    assert rows_after == collect_sorted_rows(
        facts_before.unionByName(accepted.drop("inserted_at"))
    )
    assert collect_sorted_rows(stocked.read(REJECTED_INSERTS)) == collect_sorted_rows(
        outcomes.filter("outcome <> 'appended'")
    )
    assert (
        append_valid_inserts(stocked, inserts).filter("outcome = 'appended'").isEmpty()
    )
    assert collect_sorted_rows(stocked.read(FACTS)) == rows_after


def test_summaries_stay_consistent_after_inserts_replays_and_price_updates(
    spark, odd_data, stocked
):
    for summary in (DAILY_SUMMARY, PRODUCT_MART, LIFECYCLE_TRACKER):
        start_upkeep(stocked, summary)
    inserts = read_input(spark, odd_data, INSERTS)
    apply_inserts(stocked, inserts.filter("units_sold > 2"))
    apply_inserts(stocked, inserts)
    assert apply_inserts(stocked, inserts).isEmpty()
    load_sales(
        create_df(spark, FEED, [make_feed_row(1, price_per_unit="$77.70")]), stocked
    )

    facts = stocked.read(FACTS)
    products = stocked.read(PRODUCT)
    assert collect_sorted_rows(stocked.read(DAILY_SALES)) == collect_sorted_rows(
        daily_sales(facts)
    )
    assert collect_sorted_rows(stocked.read(PRODUCT_ANALYTICS)) == collect_sorted_rows(
        product_analytics(facts, products)
    )
    assert (Decimal("77.70"),) in collect_sorted_rows(
        stocked.read(PRODUCT_ANALYTICS), "avg_unit_cost"
    )
    assert not stocked.read(STAGE_TRANSITIONS).isEmpty()
    refresh_marts(stocked)
    assert stocked.read(STAGE_TRANSITIONS).isEmpty()


def test_every_feed_row_is_either_staged_or_quarantined_unchanged(
    spark, odd_data, warehouse
):
    feed = read_input(spark, odd_data, FEED)
    quarantine_feed(feed, warehouse)
    staged = warehouse.read(STAGED_FEED)
    assert collect_sorted_rows(staged) == collect_sorted_rows(
        read_valid_sales(spark, odd_data)
    )
    assert collect_sorted_rows(warehouse.read(QUARANTINE)) == collect_sorted_rows(
        feed.join(staged, "row_seq", "left_anti")
    )


def test_random_sample_covers_strata_reaches_min_rows_and_is_deterministic(
    spark, tmp_path
):
    rows = [
        make_feed_row(n, product_name=f"P{n // 2}", retailer_id=n) for n in range(800)
    ]
    feed = create_df(
        spark,
        FEED,
        rows + [make_feed_row(n, city=None, state=None) for n in range(800, 900)],
    )
    report, sample_df = load_random_sample(feed, str(tmp_path / "one"))
    sample_rows = collect_sorted_rows(
        sample_df, "sample_no", "is_top_up", "row_seq", "transaction_id"
    )
    assert [row[:2] for row in sample_rows] == [(n, n > 400) for n in range(1, 501)]
    assert {row_seq // 2 for _, _, row_seq, _ in sample_rows[:400]} == set(range(400))
    assert 160 < sum(row_seq % 2 for _, _, row_seq, _ in sample_rows[:400]) < 240
    assert len({row[2] for row in sample_rows}) == 500 and all(
        (row[3] is None) == (row[2] >= 800) for row in sample_rows
    )
    assert dict(collect_sorted_rows(report.audit))["new_retailers"] == 800
    assert collect_sorted_rows(
        load_random_sample(feed.repartition(5), str(tmp_path / "two"))[1]
    ) == collect_sorted_rows(sample_df)


def test_batch_without_dimension_changes_skips_dimension_writes_and_cleans_up_scratch(
    spark, warehouse
):
    def list_table_folders():
        return [warehouse.folders(table) for table in (*DIMENSIONS, QUARANTINE)]

    deliveries.load_feed_batch(create_df(spark, FEED, [make_feed_row(1)]), warehouse)
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    folders_before = list_table_folders()
    scratch_paths_before = set(checkpoint_dir.glob("*/*"))
    deliveries.load_feed_batch(create_df(spark, FEED, [make_feed_row(2)]), warehouse)
    assert list_table_folders() == folders_before and warehouse.read(FACTS).count() == 2
    assert set(checkpoint_dir.glob("*/*")) <= scratch_paths_before


def test_audits_every_file_including_empty_files(spark, tmp_path):
    record = "Acme,101,5/1/2021,East,Maine,Portland,Cap,$10,2,$20,$6,30%,Online"
    (input_dir := tmp_path / "in box").mkdir()
    (input_dir / "a.csv").write_text("\n".join([HEADER, record, record]))
    (input_dir / "b +.csv").write_text(
        "\n".join([HEADER, record, record.replace("Portland,Cap", ",Hat")])
    )
    (input_dir / "c 100%.csv").touch()
    assert collect_sorted_rows(
        load_csv_folder(spark, str(input_dir), str(tmp_path / "warehouse")).file_audit
    ) == [
        ("a.csv", "ok", 2, 1, 1, 1, 1, 1, 1),
        ("b +.csv", "ok", 2, 2, 2, 0, 1, 0, 1),
        ("c 100%.csv", "bad_header", 0, 0, 0, 0, 0, 0, 0),
    ]


def test_filters_existing_ids_from_sparse_batch_above_broadcast_limit(
    spark, monkeypatch
):
    monkeypatch.setattr("tillhouse.operators.facts._MAX_BROADCAST_IDS", 10)
    inserts = spark.range(6000).selectExpr(
        "id * id * 100 - 5000 AS transaction_id", "id AS units_sold"
    )
    new_inserts = filter_new_inserts(inserts, inserts.filter("units_sold % 3 > 0"))
    assert collect_sorted_rows(new_inserts, "units_sold") == [
        (n,) for n in range(0, 6000, 3)
    ]
