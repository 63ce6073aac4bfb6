"""Command-line interface with one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tripmill.catalog import QUERIES, describe
from tripmill.jobs.curation import CuratedTrips
from tripmill.jobs.daily_summary import DailySummary
from tripmill.jobs.monthly_table import (
    read_monthly_table,
    reload_month,
    write_monthly_table,
)
from tripmill.jobs.quarantine import quarantine
from tripmill.jobs.report_batch import (
    ANNUAL_REPORTS,
    BATCH_REPORTS,
    IfExists,
    write_reports,
)
from tripmill.jobs.travel_times import write_travel_times
from tripmill.operators.trip_sets import TripYear, UncheckedTripYear
from tripmill.schema import DEFAULT_YEAR
from tripmill.session import build_session
from tripmill.sources.csv_audit import audit_trip_folder
from tripmill.sources.csv_files import read_csv_year, read_zones, trip_files
from tripmill.sources.report_folders import write_report
from tripmill.sources.tables import read_year
from tripmill.sources.views import register_views
from tripmill.streaming.feeds import read_csv_stream
from tripmill.streaming.live_tables import (
    LiveHourlyRevenue,
    LivePickupZones,
    LivePreparedTrips,
    LiveTripsByMonth,
)

Arguments = argparse.Namespace

LIVE_TABLES = {
    "prepared-trips": LivePreparedTrips,
    "trips-by-month": LiveTripsByMonth,
    "pickup-zones": LivePickupZones,
    "hourly-revenue": LiveHourlyRevenue,
}


def _load_trips(spark: SparkSession, args: Arguments) -> TripYear:
    if not args.lookup:
        return read_year(spark, args.input, args.year)
    if not trip_files(spark, args.input):
        raise FileNotFoundError(f"There are no trip files in {args.input}.")
    return read_csv_year(spark, args.input, args.lookup, args.year)


def _output_result(result_df: DataFrame, args: Arguments) -> None:
    if args.output:
        write_report(result_df, args.output, args.overwrite)
    else:
        result_df.show(args.rows, truncate=40)


def _list(args: Arguments) -> None:
    """List the named queries."""
    for name in QUERIES:
        print(f"{name}: {describe(name)}")


def _query(args: Arguments) -> None:
    """Run a named query."""
    spark = build_session()
    _output_result(QUERIES[args.name](spark, _load_trips(spark, args)), args)


def _sql(args: Arguments) -> None:
    """Run SQL on the views timed_trips, zone_lookup and trip_data."""
    spark = build_session()
    register_views(_load_trips(spark, args))
    _output_result(spark.sql(args.statement), args)


def _reports(args: Arguments) -> None:
    """Write the annual reports, one CSV folder each."""
    spark = build_session()
    trips = (
        read_monthly_table(spark, args.input)
        if args.stored
        else _load_trips(spark, args)
    )
    for name, action in write_reports(
        trips, args.output, args.only, args.if_exists
    ).items():
        print(f"{name}: {action}")


def _store(args: Arguments) -> None:
    """Write the prepared trips to a table partitioned by month, or reload one month."""
    trips = _load_trips(build_session(), args)
    if args.month:
        reload_month(trips, args.output, args.month, args.allow_empty)
    else:
        write_monthly_table(trips, args.output)


def _quarantine(args: Arguments) -> None:
    """Write the records rejected during preparation, with their rejection reasons."""
    quarantine(_load_trips(build_session(), args), args.output).groupBy(
        "reason"
    ).count().show()


def _curate(args: Arguments) -> None:
    """Publish the curated trips, and quarantine duplicates, voids and implausible records."""
    spark = build_session()
    curated = CuratedTrips(spark, args.output)
    curated.publish(_load_trips(spark, args))
    curated.totals().groupBy("outcome").sum("record_count").toDF(
        "outcome", "records"
    ).show()


def _travel_times(args: Arguments) -> None:
    """Write the typical travel time for each pair of connected zones."""
    print(
        f"{write_travel_times(_load_trips(build_session(), args), args.output).count()} pairs stored"
    )


def _audit(args: Arguments) -> None:
    """Audit the trip CSV files, accounting for every line."""
    _output_result(
        audit_trip_folder(build_session(), args.input, args.year).orderBy("file_name"),
        args,
    )


def _merge(args: Arguments) -> None:
    """Merge new trip CSV files into the daily summary."""
    for file_name in DailySummary(build_session(), args.output, args.year).merge_folder(
        args.input
    ):
        print(f"{file_name}: loaded")


def _watch(args: Arguments) -> None:
    """Stream incoming trip CSV files into a live table."""
    spark = build_session()
    stream_df = read_csv_stream(spark, args.input, args.files_per_batch)
    trips = UncheckedTripYear(stream_df, read_zones(spark, args.lookup), args.year)
    LIVE_TABLES[args.table](spark, args.output).run(trips, args.every)


def _build_option_groups() -> dict[str, argparse.ArgumentParser]:
    """Build parent parsers for the options shared by multiple subcommands."""
    names = ("csv", "csv_or_parquet", "folder", "result")
    groups = {name: argparse.ArgumentParser(add_help=False) for name in names}
    groups["csv"].add_argument(
        "--input", required=True, help="folder of trip CSV files"
    )
    groups["csv_or_parquet"].add_argument(
        "--input",
        required=True,
        help="folder of trips.parquet and zones.parquet or, with --lookup, of trip CSV files",
    )
    groups["csv_or_parquet"].add_argument("--lookup", help="zone lookup CSV file")
    groups["folder"].add_argument("--output", required=True, help="folder to write to")
    groups["result"].add_argument(
        "--output", help="CSV folder to write instead of showing rows"
    )
    groups["result"].add_argument(
        "--overwrite", action="store_true", help="replace that folder"
    )
    groups["result"].add_argument(
        "--rows", type=int, default=20, help="number of rows to show"
    )
    return groups


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tripmill", description="Analytics for cab trips."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    groups = _build_option_groups()

    def add_command(name: str, handler: Callable[[Arguments], None], *group_names: str):
        parents = [groups[group_name] for group_name in group_names]
        subparser = subparsers.add_parser(name, help=handler.__doc__, parents=parents)
        subparser.set_defaults(run=handler)
        if group_names:
            subparser.add_argument(
                "--year", type=int, default=DEFAULT_YEAR, help="year to keep"
            )
        return subparser

    add_command("list", _list)

    query = add_command("query", _query, "csv_or_parquet", "result")
    query.add_argument("name", choices=QUERIES, metavar="NAME")

    add_command("sql", _sql, "csv_or_parquet", "result").add_argument("statement")

    reports = add_command("reports", _reports, "csv_or_parquet", "folder")
    reports.add_argument(
        "--if-exists", choices=[mode.value for mode in IfExists], default="error"
    )
    reports.add_argument(
        "--stored", action="store_true", help="the input is a table from 'store'"
    )
    reports.add_argument(
        "--only",
        nargs="+",
        choices=BATCH_REPORTS,
        default=list(ANNUAL_REPORTS),
        metavar="NAME",
        help="reports to write instead of the annual set",
    )

    store = add_command("store", _store, "csv_or_parquet", "folder")
    store.add_argument(
        "--month", type=int, choices=range(1, 13), help="replace only this month"
    )
    store.add_argument(
        "--allow-empty", action="store_true", help="even if it has no trips now"
    )

    add_command("quarantine", _quarantine, "csv_or_parquet", "folder")
    add_command("curate", _curate, "csv_or_parquet", "folder")
    add_command("travel-times", _travel_times, "csv_or_parquet", "folder")
    add_command("audit", _audit, "csv", "result")
    add_command("merge", _merge, "csv", "folder")

    watch = add_command("watch", _watch, "csv", "folder")
    watch.add_argument("table", choices=LIVE_TABLES)
    watch.add_argument("--lookup", required=True, help="zone lookup CSV file")
    watch.add_argument("--every", help="keep running at an interval such as '1 minute'")
    watch.add_argument(
        "--files-per-batch", type=int, help="most files to take in at once"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("tripmill").setLevel(logging.INFO)
    try:
        args.run(args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"tripmill: {error}\n")
