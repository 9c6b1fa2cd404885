"""Command-line interface: ``python -m tillhouse <command>``."""

import argparse
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.jobs import all_jobs
from tillhouse.marts.refresh import refresh_marts
from tillhouse.marts.snapshots import snapshot_market_performance
from tillhouse.marts.views import VIEWS, publish_views
from tillhouse.operators.integrity import IntegrityError, check_integrity
from tillhouse.plans.appending import append_valid_inserts
from tillhouse.plans.corrections import correct_stored_facts, delete_delivery_facts
from tillhouse.plans.csv_loading import load_csv_folder, rebuild_from_csv_folder
from tillhouse.plans.deliveries import build_delivery_report, load_new_deliveries
from tillhouse.plans.export import export_sales
from tillhouse.plans.live_views import enable_view_maintenance
from tillhouse.plans.loading import (
    SAMPLED_LOAD,
    LoadOptions,
    MalformedFeedError,
    load_sales,
)
from tillhouse.quality.reconciliation import reconcile_summaries
from tillhouse.runtime import checkpoint_dataframe
from tillhouse.schemas import FACTS, FEED, INSERTS, Table
from tillhouse.session import build_session
from tillhouse.sources.warehouse import ConcurrentChangeError, Warehouse
from tillhouse.streaming.loading import build_file_report, watch_csv_folder

Arguments = argparse.Namespace

_POSITIONALS = {
    "warehouse": "the warehouse's folder",
    "csv_folder": "a folder of sales CSV files",
    "feed": "the Parquet path of a raw feed",
    "inserts": "the Parquet path of an insert log",
    "delivery": "the source_file of a loaded delivery",
    "data_dir": "the folder of the input tables",
    "export_folder": "the folder that holds the exports",
}


def _read_table(spark: SparkSession, path: str, table: Table) -> DataFrame:
    return spark.read.schema(table.ddl).parquet(path)


def _build_load_options(args: Arguments) -> LoadOptions:
    return LoadOptions(args.dedup, args.sample, args.min_rows, args.seed, args.strict)


def _show(df: DataFrame, args: Arguments) -> None:
    df.show(args.rows, truncate=60)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in job on a folder of input tables."""
    result = all_jobs()[args.job](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        _show(result, args)


def _init(spark: SparkSession, args: Arguments) -> None:
    """Create an empty warehouse, or initialize one from existing tables."""
    print(Warehouse.create(spark, args.warehouse, args.start_from).location)


def _load_csv(spark: SparkSession, args: Arguments) -> None:
    """Load a folder of CSV files, rejecting invalid files in full."""
    report = load_csv_folder(
        spark, args.csv_folder, args.warehouse, _build_load_options(args)
    )
    _show(report.files.orderBy("file_name"), args)
    _show(report.file_audit.orderBy("file_name"), args)
    _show(report.audit, args)


def _rebuild(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the star schema and marts from a folder of CSV files."""
    _show(
        rebuild_from_csv_folder(
            spark, args.csv_folder, args.warehouse, _build_load_options(args)
        ),
        args,
    )


def _watch(spark: SparkSession, args: Arguments) -> None:
    """Load the CSV files that have arrived in a folder since the last run."""
    warehouse = Warehouse.create(spark, args.warehouse)
    watch_csv_folder(
        args.csv_folder, warehouse, _build_load_options(args), args.every
    ).awaitTermination()
    _show(build_file_report(warehouse).orderBy("file_name"), args)


def _load_feed(spark: SparkSession, args: Arguments) -> None:
    """Load a raw feed, quarantining malformed rows."""
    warehouse = Warehouse.create(spark, args.warehouse)
    _show(
        load_sales(
            _read_table(spark, args.feed, FEED), warehouse, _build_load_options(args)
        ).audit,
        args,
    )


def _load_deliveries(spark: SparkSession, args: Arguments) -> None:
    """Load all valid rows from feed deliveries that have not been loaded yet."""
    warehouse = Warehouse.create(spark, args.warehouse)
    load_new_deliveries(_read_table(spark, args.feed, FEED), warehouse)
    _show(build_delivery_report(warehouse).orderBy("source_file"), args)


def _append(spark: SparkSession, args: Arguments) -> None:
    """Append logged inserts to the fact table, enforcing key constraints."""
    outcomes = append_valid_inserts(
        Warehouse.open(spark, args.warehouse), _read_table(spark, args.inserts, INSERTS)
    )
    _show(outcomes.groupBy("outcome").count(), args)


def _unload_delivery(spark: SparkSession, args: Arguments) -> None:
    """Delete a delivery's fact rows and restate the summaries."""
    print(
        f"Removed {delete_delivery_facts(spark, args.warehouse, args.delivery)} fact(s)."
    )


def _correct_facts(spark: SparkSession, args: Arguments) -> None:
    """Update existing fact rows with corrected amounts from a feed and restate the summaries."""
    _show(
        correct_stored_facts(_read_table(spark, args.feed, FEED), args.warehouse)
        .groupBy("is_changed")
        .count(),
        args,
    )


def _enable_auto_refresh(spark: SparkSession, args: Arguments) -> None:
    """Build both marts and enable automatic refresh on every change."""
    enable_view_maintenance(Warehouse.open(spark, args.warehouse), args.database)


def _reconcile(spark: SparkSession, args: Arguments) -> None:
    """List summary rows that do not match the fact table, and fail if there are any."""
    mismatches = checkpoint_dataframe(reconcile_summaries(spark, args.warehouse))
    _show(mismatches, args)
    if not mismatches.isEmpty():
        raise SystemExit("The summaries disagree with the facts.")


def _refresh(spark: SparkSession, args: Arguments) -> None:
    """Rebuild the marts and the daily summary, and print their control totals."""
    _show(refresh_marts(Warehouse.open(spark, args.warehouse), args.database), args)


def _snapshot(spark: SparkSession, args: Arguments) -> None:
    """Write dated snapshots of the market mart to its history table."""
    inserts = _read_table(spark, args.inserts, INSERTS) if args.inserts else None
    warehouse = Warehouse.open(spark, args.warehouse)
    history = snapshot_market_performance(
        warehouse, args.dates or date.today(), inserts
    )
    _show(history.orderBy("snapshot_date", "region", ascending=[False, True]), args)


def _show_view(spark: SparkSession, args: Arguments) -> None:
    """Print one of the views over the stored marts."""
    view = publish_views(Warehouse.open(spark, args.warehouse))[args.name]
    _show(view.orderBy("total_sales", ascending=False), args)


def _check_integrity(spark: SparkSession, args: Arguments) -> None:
    """Check the star schema's key constraints, and fail on any violation."""
    warehouse = Warehouse.open(spark, args.warehouse)
    results = checkpoint_dataframe(
        check_integrity(warehouse.dimensions(), {FACTS.name: warehouse.read(FACTS)})
    )
    _show(results, args)
    if not results.filter("violations > 0").isEmpty():
        raise SystemExit("The warehouse has key violations.")


def _export(spark: SparkSession, args: Arguments) -> None:
    """Export all facts as CSV files in the feed's format."""
    warehouse = Warehouse.open(spark, args.warehouse)
    print(
        export_sales(warehouse.read(FACTS), warehouse.dimensions(), args.export_folder)
    )


def _list_unused_folders(spark: SparkSession, args: Arguments) -> None:
    """List warehouse folders that are no longer referenced by any table."""
    for folder in Warehouse.open(spark, args.warehouse).unused_folders():
        print(folder)


def _add_load_options(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--no-dedup",
        dest="dedup",
        action="store_false",
        help="keep a stratum's later rows",
    )
    parser.add_argument(
        "--no-sample",
        dest="sample",
        action="store_false",
        help="load all rows that are kept",
    )
    parser.add_argument(
        "--min-rows",
        type=int,
        default=SAMPLED_LOAD.min_rows,
        help="the floor of the sample",
    )
    parser.add_argument(
        "--seed",
        type=int,
        default=SAMPLED_LOAD.seed,
        help="the seed of the random draws",
    )
    parser.add_argument(
        "--strict", action="store_true", help="load nothing if any input is malformed"
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail sales warehouse on Spark."
    )
    parser.add_argument(
        "--master", help="the Spark master; by default that of the Spark configuration"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many rows of a result to print"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("jobs", help="List the ready-made jobs.")

    def add_command(name: str, action, *positionals: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.set_defaults(action=action)
        for positional in positionals:
            subparser.add_argument(positional, help=_POSITIONALS[positional])
        return subparser

    run_parser = add_command("run", _run)
    run_parser.add_argument(
        "job",
        choices=sorted(all_jobs()),
        metavar="job",
        help="a name that `jobs` lists",
    )
    run_parser.add_argument("data_dir", help=_POSITIONALS["data_dir"])
    run_parser.add_argument(
        "--output", help="a new folder to write the whole result to, as Parquet"
    )

    add_command("init", _init, "warehouse").add_argument(
        "--start-from", help=_POSITIONALS["data_dir"]
    )
    _add_load_options(add_command("load-csv", _load_csv, "csv_folder", "warehouse"))
    _add_load_options(add_command("rebuild", _rebuild, "csv_folder", "warehouse"))
    watch_parser = add_command("watch", _watch, "csv_folder", "warehouse")
    watch_parser.add_argument(
        "--every", help="keep running, and look at this interval, such as '1 minute'"
    )
    _add_load_options(watch_parser)
    _add_load_options(add_command("load-feed", _load_feed, "feed", "warehouse"))
    add_command("load-deliveries", _load_deliveries, "feed", "warehouse")
    add_command("append", _append, "inserts", "warehouse")
    add_command("unload", _unload_delivery, "delivery", "warehouse")
    add_command("correct", _correct_facts, "feed", "warehouse")

    add_command("refresh", _refresh, "warehouse").add_argument(
        "--database", help="publish the views in it"
    )
    add_command("keep-current", _enable_auto_refresh, "warehouse").add_argument(
        "--database", help="publish the views in it"
    )
    snapshot_parser = add_command("snapshot", _snapshot, "warehouse")
    snapshot_parser.add_argument(
        "dates", nargs="*", type=date.fromisoformat, help="ISO dates; by default today"
    )
    snapshot_parser.add_argument("--inserts", help=_POSITIONALS["inserts"])
    add_command("view", _show_view, "warehouse").add_argument(
        "name", choices=[view.name for view in VIEWS]
    )
    add_command("check", _check_integrity, "warehouse")
    add_command("reconcile", _reconcile, "warehouse")
    add_command("export", _export, "warehouse", "export_folder")
    add_command("unused", _list_unused_folders, "warehouse")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "jobs":
        for name, job in sorted(all_jobs().items()):
            print(f"{name:33}{job.__doc__}")
        return
    try:
        args.action(SparkSession.getActiveSession() or build_session(args.master), args)
    except (
        MalformedFeedError,
        IntegrityError,
        ConcurrentChangeError,
        FileNotFoundError,
    ) as error:
        raise SystemExit(str(error)) from error
