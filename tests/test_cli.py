"""End-to-end CLI tests, from loading synthetic sales files to querying the views."""

import pytest

from tests.support import HEADER
from tillhouse.cli import main
from tillhouse.schemas import FEED, INSERTS
from tillhouse.sources.inputs import input_path

RECORD = "Acme,101,5/1/2021,East,Maine,Portland,Cap,$10,2,$20,$6,30%,Online"


@pytest.fixture
def run(spark, capsys):
    def invoke_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out.replace(" ", "")

    return invoke_cli


def test_lists_jobs_and_writes_job_output(spark, run, odd_data, tmp_path):
    assert "build_daily_salesRebuildthedailysummary." in run("jobs")
    run("run", "build_daily_sales", odd_data, "--output", tmp_path / "days")
    assert spark.read.parquet(str(tmp_path / "days")).columns == [
        "sale_date",
        "total_daily_sales",
    ]


def test_csv_load_view_export_and_rebuild_end_to_end(run, tmp_path):
    landing_dir = tmp_path / "inbox"
    warehouse = tmp_path / "warehouse"
    landing_dir.mkdir()
    (landing_dir / "a.csv").write_text("\n".join([HEADER, RECORD, RECORD]))
    assert "|facts|2|" in run(
        "load-csv", landing_dir, warehouse, "--no-dedup", "--no-sample"
    )
    assert "|a.csv|ok|2|" in run("watch", landing_dir, warehouse)
    assert "|daily_sales|1|40.00|" in run("refresh", warehouse)
    assert "|East|40.00|4|10.00|0.00|100.00|" in run(
        "view", warehouse, "market_penetration"
    )
    assert "|2021-02-01|East|40.00|" in run("snapshot", warehouse, "2021-02-01")
    assert "|sales_transaction|product_id|foreign_key|0|0|" in run("check", warehouse)
    export_path = run("export", warehouse, tmp_path / "exports").strip()
    assert "|Cap|2021-01-05|2|20.00|" in run("rebuild", export_path, warehouse)
    assert "/sales_transaction/" in run("unused", warehouse)


def test_commands_on_existing_tables(run, odd_data, tmp_path):
    run("init", tmp_path, "--start-from", odd_data)
    assert "|duplicate_id|" in run("append", input_path(odd_data, INSERTS), tmp_path)
    assert "|é.csv|" in run("load-deliveries", input_path(odd_data, FEED), tmp_path)
    with pytest.raises(SystemExit, match="Malformed value"):
        run("load-feed", input_path(odd_data, FEED), tmp_path, "--strict")
    with pytest.raises(SystemExit, match="key violations"):
        run("check", tmp_path)
    with pytest.raises(SystemExit, match="no warehouse"):
        run("refresh", tmp_path / "elsewhere")
