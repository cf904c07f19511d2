"""Command-line interface. See `python -m orderloom --help`."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from orderloom.catalog import all_queries
from orderloom.model.raw import RAW, REVIEWS
from orderloom.operators.tally import row_counts
from orderloom.plans.quality.audits import ORDER_STATUSES
from orderloom.plans.raw.load import build_delivery_load_report
from orderloom.plans.warehouse.run import WarehousePolicy, Warehouse
from orderloom.session import build_session
from orderloom.sources.csv_files import PlainDeliveries
from orderloom.sources.folders import new_run_id
from orderloom.sources.inputs import RawTables
from orderloom.streaming.ingest import load_deliveries
from orderloom.streaming.runner import await_queries


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")
        return
    logging.basicConfig(format="%(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    result_df = args.job(build_session(args.master), args)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.rows, truncate=False)


def _create_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    policy = WarehousePolicy(args.statuses, blank_as_unknown=args.blank_as_unknown)
    return Warehouse(spark, args.warehouse, policy=policy)


def _run(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _create_warehouse(spark, args)
    kpis_df = warehouse.run(
        PlainDeliveries(spark, args.deliveries, args.multi_line),
        args.run_id,
        stored=RawTables(spark, args.stored) if args.stored else None,
        reset_all=args.reset_all,
        reset_reviews=args.reset_reviews,
        strict=args.strict,
    )
    if args.catalog:
        warehouse.publish_catalog(args.catalog)
    return kpis_df


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    deliveries = PlainDeliveries(spark, args.deliveries, args.multi_line)
    return _create_warehouse(spark, args).catch_up(deliveries, args.run_id)


def _compact(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    warehouse = _create_warehouse(spark, args)
    warehouse.compact(new_run_id())
    return row_counts(warehouse.raw_tables())


def _stream(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    raw_root = _create_warehouse(spark, args).raw_root
    deliveries = PlainDeliveries(spark, args.deliveries, args.multi_line)
    seed_tables = RawTables(spark, args.stored) if args.stored else None
    await_queries(*load_deliveries(deliveries, raw_root, seed_tables, args.interval))
    return build_delivery_load_report(spark, raw_root)


def _sql(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    _create_warehouse(spark, args).publish_views()
    return spark.sql(args.statement)


def _report(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    return _create_warehouse(spark, args).report(args.name, args.run_id)


def _query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    query = all_queries()[args.name]
    if not args.root:
        return query(spark, args.data)
    if "root" not in inspect.signature(query).parameters:
        raise SystemExit(f"{args.name} keeps no tables, so it takes no --root")
    return query(spark, args.data, root=args.root)


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--master", help="Spark master URL; leave out under spark-submit"
    )
    common.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    common.add_argument(
        "--rows", type=int, default=20, help="rows to print without --output"
    )

    warehouse = argparse.ArgumentParser(add_help=False, parents=[common])
    warehouse.add_argument(
        "--warehouse", required=True, help="the warehouse's root folder"
    )
    warehouse.add_argument(
        "--statuses",
        nargs="+",
        default=ORDER_STATUSES,
        help="the order statuses that audits allow",
    )
    warehouse.add_argument(
        "--blank-as-unknown",
        action="store_true",
        help="show blank categories and payment types as 'unknown' in the dashboard views",
    )

    ingest = argparse.ArgumentParser(add_help=False, parents=[warehouse])
    ingest.add_argument(
        "--deliveries", required=True, help="CSV files, a subfolder per dataset"
    )
    ingest.add_argument(
        "--stored", help="a data folder whose raw tables seed a new warehouse"
    )
    ingest.add_argument(
        "--multi-line",
        nargs="*",
        default=[REVIEWS.name],
        choices=list(RAW),
        metavar="DATASET",
        help="the datasets whose quoted fields may hold line breaks (default: reviews)",
    )

    parser = argparse.ArgumentParser(prog="orderloom")
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the queries")

    query = subparsers.add_parser(
        "query", parents=[common], help="run one query on a data folder"
    )
    query.add_argument("name", choices=list(all_queries()), metavar="NAME")
    query.add_argument(
        "--data", required=True, help="the folder of Parquet input tables"
    )
    query.add_argument(
        "--root", help="where a job that writes keeps its tables between calls"
    )
    query.set_defaults(job=_query)

    run = subparsers.add_parser(
        "run", parents=[ingest], help="take deliveries through all layers"
    )
    run.add_argument(
        "--run-id", required=True, help="give the same id again to resume a run"
    )
    run.add_argument("--reset-all", action="store_true", help="replace all raw tables")
    run.add_argument(
        "--reset-reviews", action="store_true", help="replace the raw reviews"
    )
    run.add_argument(
        "--strict", action="store_true", help="fail instead of quarantining rows"
    )
    run.add_argument(
        "--catalog", help="also publish the layers as <CATALOG>_raw, _clean and so on"
    )
    run.set_defaults(job=_run)

    catch_up = subparsers.add_parser(
        "catch-up", parents=[ingest], help="add new files, no rebuild"
    )
    catch_up.add_argument(
        "--run-id", required=True, help="give the same id again to resume"
    )
    catch_up.set_defaults(job=_catch_up)

    compact = subparsers.add_parser(
        "compact", parents=[warehouse], help="merge raw's small folders"
    )
    compact.set_defaults(job=_compact)

    stream = subparsers.add_parser(
        "stream", parents=[ingest], help="load new files into raw"
    )
    stream.add_argument(
        "--interval", help="keep running, with a batch this often: '1 minute'"
    )
    stream.set_defaults(job=_stream)

    sql = subparsers.add_parser(
        "sql", parents=[warehouse], help="query the published views"
    )
    sql.add_argument("statement")
    sql.set_defaults(job=_sql)

    report = subparsers.add_parser(
        "report", parents=[warehouse], help="show a report of a run"
    )
    report.add_argument("name", help="for example raw_load, deep_audit or row_counts")
    report.add_argument("--run-id", required=True)
    report.set_defaults(job=_report)
    return parser
