"""The ``tripflow`` command: run a job or a named query and print its result."""

import argparse
import inspect
import json
import logging
from collections import defaultdict
from collections.abc import Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tripflow.jobs.cluster_stats import run_cluster_stats
from tripflow.jobs.ingest import (
    ingest_files,
    quarantine_malformed_lines,
    store_delivery,
)
from tripflow.jobs.monthly_reports import run_monthly_reports
from tripflow.jobs.publish import publish_site_data
from tripflow.jobs.resumable_pickups import ResumablePickups
from tripflow.plans.catalog import QUERIES, Query
from tripflow.sources.lines import read_monthly_lines
from tripflow.sources.reports import write_report
from tripflow.sources.tables import TripData
from tripflow.sources.trip_files import infer_file_schemas, read_trips

_MAX_DISPLAY_ROWS = 50


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active SparkSession, creating one from the Spark config if needed."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            options = "".join(
                f" [{key}={value}]" for key, value in _get_query_options(query).items()
            )
            print(f"{name}{options}\n    {inspect.getdoc(query)}")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tripflow").setLevel(logging.INFO)
    spark = SparkSession.builder.appName(f"tripflow {args.command}").getOrCreate()
    result = args.run(spark, args)
    if args.csv:
        write_report(result, args.csv)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(_MAX_DISPLAY_ROWS, truncate=60)


def _run_check(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Quarantine the malformed lines of trip CSV files, and show each file's columns and types."""
    lines = read_monthly_lines(spark, _group_paths_by_month(args.trips))
    quarantine_malformed_lines(lines, args.output, quoted=True)
    return infer_file_schemas(lines, quoted=True).orderBy("file_name", "position")


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load trip CSV files and the lookup into a data folder."""
    trips = ingest_files(
        spark, _group_paths_by_month(args.trips), args.zones, args.data
    )
    return trips.groupBy("file_month").count().orderBy("file_month")


def _run_deliver(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Load the CSV files of corrected or late months into a data folder, as a delivery."""
    delivery_df = store_delivery(
        read_trips(spark, _group_paths_by_month(args.trips)), args.number, args.data
    )
    group_cols = ["delivery_no", "file_month"]
    return delivery_df.groupBy(group_cols).count().orderBy(group_cols)


def _run_reports(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Turn trip CSV files and the lookup into the seven exported reports."""
    trip_paths = _group_paths_by_month(args.trips)
    totals = run_monthly_reports(
        spark, trip_paths, args.zones, args.output, args.graph_month
    )
    return totals.orderBy("report", "month")


def _run_publish(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Curate saved reports into the datasets that charts and tables load."""
    return publish_site_data(spark, args.reports, args.output).orderBy(
        "dataset", "month"
    )


def _run_clusters(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Cluster one month's trips and export the clusters' statistics."""
    trips = TripData(spark, args.data).trips
    return run_cluster_stats(trips, args.output, args.month, args.k, args.seed).drop(
        "centre"
    )


def _run_pickups(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Make or resume the month-by-month pickup report."""
    data = TripData(spark, args.data)
    report = ResumablePickups(spark, args.output)
    report.run(data.trips, data.zones, args.run_no, args.max_months)
    return report.finished().orderBy("month")


def _run_query(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    query = QUERIES[args.name]
    options = dict(args.set)
    if args.output:
        options["output"] = args.output
    accepted = _get_query_options(query)
    if unknown := options.keys() - accepted:
        raise SystemExit(
            f"{args.name} has no option {min(unknown)}; it takes {list(accepted)}."
        )
    return query(spark, args.data, **options)


def _get_query_options(query: Query) -> dict[str, Any]:
    """Return a query's optional parameters and their default values."""
    parameters = inspect.signature(query).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _parse_option(text: str) -> tuple[str, Any]:
    name, _, value = text.partition("=")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _parse_month_and_path(text: str) -> tuple[int, str]:
    month, _, path = text.partition("=")
    if not (month.isdecimal() and path):
        raise argparse.ArgumentTypeError(f"expected MONTH=PATH, got {text!r}")
    return int(month), path


def _group_paths_by_month(
    month_path_pairs: Sequence[tuple[int, str]],
) -> dict[int, list[str]]:
    paths_by_month = defaultdict(list)
    for month, path in month_path_pairs:
        paths_by_month[month].append(path)
    return paths_by_month


def _build_parser() -> argparse.ArgumentParser:
    files, zones, data, output, result = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    files.add_argument(
        "--trips",
        required=True,
        nargs="+",
        type=_parse_month_and_path,
        metavar="MONTH=PATH",
        help="a month label and its CSV file, folder or pattern",
    )
    zones.add_argument("--zones", required=True, help="the zone lookup CSV file")
    data.add_argument("--data", required=True, help="the folder of the Parquet tables")
    output.add_argument(
        "--output", required=True, help="the folder for the job's datasets"
    )
    formats = result.add_mutually_exclusive_group()
    formats.add_argument(
        "--csv", metavar="PATH", help="write the result instead of showing it"
    )
    formats.add_argument(
        "--parquet", metavar="PATH", help="the same, also for results with arrays"
    )

    parser = argparse.ArgumentParser(
        prog="tripflow", description="Trip analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the named queries.")

    def add_command(name, handler, *parents):
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, parents=[*parents, result]
        )
        subparser.set_defaults(run=handler)
        return subparser

    add_command("check", _run_check, files, output)
    add_command("ingest", _run_ingest, files, zones, data)

    deliver = add_command("deliver", _run_deliver, files, data)
    deliver.add_argument(
        "--number", type=int, required=True, help="higher supersedes lower"
    )

    reports = add_command("reports", _run_reports, files, zones, output)
    reports.add_argument(
        "--graph-month", type=int, default=1, help="the month of the zone graph"
    )

    publish = add_command("publish", _run_publish, output)
    publish.add_argument(
        "--reports", required=True, help="the output of the reports command"
    )

    clusters = add_command("clusters", _run_clusters, data, output)
    clusters.add_argument("--month", type=int, default=1, help="the month to cluster")
    clusters.add_argument("--k", type=int, default=3, help="the number of clusters")
    clusters.add_argument("--seed", type=int, default=1)

    pickups = add_command("pickups", _run_pickups, data, output)
    pickups.add_argument(
        "--run-no", type=int, default=1, help="this run's number in the ledger"
    )
    pickups.add_argument("--max-months", type=int, help="stop after this many months")

    query = add_command("query", _run_query, data)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument("--output", help="the folder for whatever the query saves")
    query.add_argument(
        "--set",
        action="append",
        default=[],
        type=_parse_option,
        metavar="OPTION=VALUE",
        help="another option of the query: a number, text or a JSON list",
    )
    return parser
