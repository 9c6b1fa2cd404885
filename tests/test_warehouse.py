"""Test that warehouse commits are atomic and never overwrite existing files."""

import shutil
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from tests.support import make_fact_row, create_df, collect_sorted_rows
from tillhouse.runtime import (
    run_concurrently,
    new_scratch_path,
    scratch_scope,
    get_checkpoint_dir,
    stage_to_parquet,
)
from tillhouse.schemas import FACTS, PRODUCT, STAR_SCHEMA, FACTS_WITH_LINEAGE
from tillhouse.sources.warehouse import BatchMarker, ConcurrentChangeError, Warehouse


def create_products_df(spark, *product_ids):
    return create_df(spark, PRODUCT, [(n, f"Product {n}", "1.00") for n in product_ids])


def read_product_ids(warehouse):
    return [row[0] for row in collect_sorted_rows(warehouse.read(PRODUCT))]


def test_new_warehouse_has_empty_star_schema(warehouse):
    for table in STAR_SCHEMA:
        assert warehouse.has(table)
        assert warehouse.read(table).dtypes == list(table.types.items())
        assert warehouse.read(table).isEmpty()


def test_create_preserves_existing_warehouse_and_open_fails_if_missing(
    spark, warehouse, tmp_path
):
    warehouse.append(PRODUCT, create_products_df(spark, 1))
    assert read_product_ids(Warehouse.create(spark, warehouse.location)) == [1]
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path / "elsewhere"))


def test_table_can_be_replaced_from_its_own_snapshot(spark, warehouse):
    warehouse.append(PRODUCT, create_products_df(spark, 1))
    warehouse.append(PRODUCT, create_products_df(spark, 2, 3))
    snapshot_df = warehouse.read(PRODUCT)
    warehouse.replace(PRODUCT, snapshot_df.filter("product_id <> 2"))
    assert read_product_ids(warehouse) == [1, 3]
    assert snapshot_df.count() == 3


def test_failed_write_rolls_back_all_tables(spark, warehouse):
    warehouse.append(PRODUCT, create_products_df(spark, 1))
    failing_df = warehouse.read(PRODUCT).withColumn(
        "product_name", F.raise_error("made-up failure")
    )
    with pytest.raises(Exception, match="made-up failure"), warehouse.change() as txn:
        txn.append(FACTS, create_df(spark, FACTS, [make_fact_row(1)]))
        assert txn.read(FACTS).count() == 1 and warehouse.read(FACTS).isEmpty()
        txn.replace(PRODUCT, failing_df)
    reopened = Warehouse.open(spark, warehouse.location)
    assert read_product_ids(reopened) == [1] and reopened.read(FACTS).isEmpty()


def test_conflicting_concurrent_commit_is_rejected(spark, warehouse):
    with pytest.raises(ConcurrentChangeError), warehouse.change() as txn:
        txn.append(PRODUCT, create_products_df(spark, 1))
        Warehouse.open(spark, warehouse.location).append(
            PRODUCT, create_products_df(spark, 2)
        )
    assert read_product_ids(warehouse) == [2]


def test_batch_markers_are_tracked_per_stream(warehouse):
    with warehouse.change(BatchMarker("feed", 4)):
        pass
    markers = [
        BatchMarker("feed", 3),
        BatchMarker("feed", 4),
        BatchMarker("feed", 5),
        BatchMarker("inserts", 0),
    ]
    assert [warehouse.has_applied(marker) for marker in markers] == [
        True,
        True,
        False,
        False,
    ]


def test_max_id_tracks_appends_and_replacements_without_rescanning(spark, warehouse):
    def get_max_product_id():
        with warehouse.change() as txn:
            return txn.highest(PRODUCT, "product_id")

    assert get_max_product_id() is None
    warehouse.append(PRODUCT, create_products_df(spark, 2**60, 3))
    assert get_max_product_id() == get_max_product_id() == 2**60

    # Add a corrupt file to the folder that was already scanned, so that a rescan would fail.
    Path(urlparse(warehouse.folders(PRODUCT)[0]).path, "garbage.parquet").write_text(
        "not Parquet"
    )
    warehouse.append(PRODUCT, create_products_df(spark, 4))
    assert get_max_product_id() == 2**60
    warehouse.replace(PRODUCT, create_products_df(spark, 5))
    assert get_max_product_id() == 5


def test_input_tables_are_read_in_place_and_not_modified(spark, odd_data):
    original_contents = {path: path.read_bytes() for path in Path(odd_data).iterdir()}
    warehouse = Warehouse.scratch(spark, odd_data)
    original_ids = read_product_ids(warehouse)
    warehouse.append(PRODUCT, create_products_df(spark, 5000))
    assert read_product_ids(warehouse) == [*original_ids, 5000]

    appended_folders = warehouse.folders(PRODUCT)[1:]
    warehouse.replace(PRODUCT, create_products_df(spark, 1))
    assert warehouse.unused_folders() == appended_folders
    assert {
        path: path.read_bytes() for path in Path(odd_data).iterdir()
    } == original_contents


def test_copied_warehouse_reads_its_own_files(spark, warehouse, tmp_path):
    warehouse.append(PRODUCT, create_products_df(spark, 1))
    (tmp_path / "warehouse" / "notes" / "drafts").mkdir(parents=True)
    warehouse_copy = Warehouse.open(
        spark, str(shutil.copytree(tmp_path / "warehouse", tmp_path / "copy"))
    )
    assert read_product_ids(warehouse_copy) == [1]
    assert warehouse_copy.folders(PRODUCT)[0].startswith(warehouse_copy.location)
    assert warehouse_copy.unused_folders() == []


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark, "label").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(stage_to_parquet(spark.range(3)))
    with scratch_scope(spark):
        scoped_files = [
            get_first_input_file(df)
            for df in run_concurrently(spark, lambda: stage_to_parquet(spark.range(3)))
        ]
        assert scoped_files[0].exists()
    assert unscoped_file.exists() and not scoped_files[0].exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_compaction_of_small_appends_preserves_rows_and_max_id(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.warehouse._MAX_SMALL_APPENDS", 3)
    for n in range(1, 10):
        with warehouse.change() as txn:
            assert (txn.highest(FACTS, "transaction_id") or 0) == n - 1
            txn.append(
                FACTS_WITH_LINEAGE if n % 2 else FACTS,
                create_df(spark, FACTS_WITH_LINEAGE, [make_fact_row(n, row_seq=n)]),
            )
        assert len(warehouse.folders(FACTS)) <= 4
    stored_rows = collect_sorted_rows(
        warehouse.read(FACTS_WITH_LINEAGE), "transaction_id", "row_seq"
    )
    assert stored_rows == [(n, n if n % 2 else None) for n in range(1, 10)]
