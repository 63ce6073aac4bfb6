"""Generate the 44 annual reports from one scan of the trips, writing each to a CSV folder.

The scan pre-aggregates the trips into five summaries. Their size depends on the cardinality of the
calendar fields, zones, distances and totals rather than on the number of trips. Reports are then
computed from the summaries and written concurrently. The summaries are persisted in the output
folder, so a run interrupted after the scan can resume without rescanning.
"""

import logging
import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from enum import Enum
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.functions.literals import create_names_df, nested_literal
from tripmill.operators.summaries import Grain, TripSummary, read_summaries, summarize
from tripmill.operators.trip_sets import TripYear
from tripmill.plans import demand, distances, overall, payments, zones
from tripmill.schema import DEFAULT_YEAR, DROPOFF, PICKUP, Side
from tripmill.sources.csv_files import read_csv_year
from tripmill.sources.report_folders import read_header, read_report, write_report
from tripmill.sources.storage import is_committed, list_names
from tripmill.sources.tables import ReportSource
from tripmill.workspace import new_scratch_path

logger = logging.getLogger(__name__)

CONCURRENT_REPORTS = 8
SUMMARY_FOLDER = "_summaries"

SKIPPED = "kept"
WRITTEN = "written"


class IfExists(str, Enum):
    """Policy for handling existing report folders."""

    ERROR = "error"
    RESUME = "resume"
    OVERWRITE = "overwrite"


class BatchReport(NamedTuple):
    """A report builder and the grain of its input summary."""

    build: Callable[[SparkSession, ReportSource], DataFrame]
    grain: Grain


def _zone_grain(side: Side) -> Grain:
    location_cols = (side.location, side.borough, side.zone)
    return (*location_cols, side.month, side.weekday, side.hour, "payment_type")


_DATE_GRAIN = ("pu_borough", "pu_month", "pu_day", "pu_weekday", "vendor_id")
_HOUR_GRAIN = ("pu_borough", "pu_month", "pu_day", "pu_hour")
_DISTANCE_GRAIN = ("pu_borough", "pu_hour", "trip_distance")
_TOTAL_AMOUNT_GRAIN = ("pu_day", "pu_hour", "total_amount")

_ANNUAL_REPORTS_BY_GRAIN = {
    _DATE_GRAIN: (
        overall.avg_distance,
        overall.avg_total,
        overall.avg_duration,
        overall.avg_efficiency,
        overall.avg_passengers,
        overall.avg_tip,
        overall.distance_range,
        overall.duration_range,
        overall.total_range,
        overall.vendor_share,
        demand.trips_by_month,
        demand.pickup_borough_share,
        demand.avg_borough_trips_by_weekday,
        demand.avg_borough_trips_by_day,
    ),
    _zone_grain(PICKUP): (
        zones.pickup_zones,
        zones.pickup_zones_spring,
        zones.pickup_zones_summer,
        zones.pickup_zones_fall,
        zones.pickup_zones_winter,
        zones.pickup_zones_nightlife,
        zones.pickup_zones_by_weekday,
        zones.pickup_zones_by_payment,
        demand.trips_by_hour,
        demand.pickups_by_borough_hour,
        demand.avg_borough_pickups_by_hour,
        demand.avg_passengers_by_borough_weekday_hour,
        payments.avg_tip_by_weekday_hour,
        payments.avg_total_by_weekday_hour,
        payments.payment_counts,
        payments.payments_by_hour,
        payments.payments_by_borough,
    ),
    _zone_grain(DROPOFF): (
        zones.dropoff_zones,
        zones.dropoff_zones_spring,
        zones.dropoff_zones_summer,
        zones.dropoff_zones_fall,
        zones.dropoff_zones_winter,
        zones.dropoff_zones_nightlife,
        zones.dropoff_zones_by_weekday,
        zones.dropoff_zones_by_payment,
        demand.dropoffs_by_borough_hour,
        demand.dropoff_borough_share,
    ),
    _DISTANCE_GRAIN: (
        distances.avg_distinct_distance_by_hour,
        distances.distinct_distances_by_borough_hour,
    ),
    _TOTAL_AMOUNT_GRAIN: (payments.avg_distinct_total_by_hour,),
}

# These reports are written only when requested by name, but can share the same scan.
_EXTRA_REPORTS_BY_GRAIN = {
    _DATE_GRAIN: (
        overall.trip_overview,
        demand.avg_daily_trips_by_weekday,
        demand.avg_daily_trips_by_month,
    ),
    _HOUR_GRAIN: (
        demand.avg_daily_pickups_by_borough_hour,
        payments.avg_revenue_by_hour,
    ),
    _zone_grain(PICKUP): (
        distances.avg_distance_by_hour,
        distances.avg_distance_by_borough_hour,
        payments.avg_tip_by_borough_hour,
        payments.top_payment_by_borough,
        payments.top_payment_by_hour,
        payments.trip_summary_cube,
        zones.top_zone_by_borough_payment,
    ),
    _zone_grain(DROPOFF): (zones.dropoff_nightlife_vs_overall,),
}


def _index_reports_by_name(
    by_grain: dict[Grain, Sequence[Callable]],
) -> dict[str, BatchReport]:
    return {
        builder.__name__: BatchReport(builder, grain)
        for grain, builders in by_grain.items()
        for builder in builders
    }


ANNUAL_REPORTS = _index_reports_by_name(_ANNUAL_REPORTS_BY_GRAIN)
BATCH_REPORTS = ANNUAL_REPORTS | _index_reports_by_name(_EXTRA_REPORTS_BY_GRAIN)


def _reports_to_write(
    spark: SparkSession, output_folder: str, names: Sequence[str], if_exists: IfExists
) -> list[str]:
    if unknown := [name for name in names if name not in BATCH_REPORTS]:
        raise ValueError(f"Unknown reports: {', '.join(unknown)}")
    existing = sorted(set(names).intersection(list_names(spark, output_folder)))
    if existing and if_exists is IfExists.ERROR:
        raise FileExistsError(
            f"Ask to resume or to overwrite, as {output_folder} already holds: {', '.join(existing)}"
        )
    resumable = existing if if_exists is IfExists.RESUME else []
    committed = {
        name for name in resumable if is_committed(spark, f"{output_folder}/{name}")
    }
    return [name for name in dict.fromkeys(names) if name not in committed]


def _summaries(
    spark: SparkSession,
    trips: TripYear | DataFrame,
    folder: str,
    grains: list[Grain],
    resume: bool,
) -> dict[Grain, TripSummary]:
    """Reuse the last run's summaries if resuming and they cover all grains; otherwise recompute."""
    last_run_id = max(
        (int(name) for name in list_names(spark, folder) if name.isdigit()), default=0
    )
    existing_summaries = (
        read_summaries(spark, f"{folder}/{last_run_id}") if resume else {}
    )
    if existing_summaries.keys() >= set(grains):
        return existing_summaries
    return summarize(trips, grains, f"{folder}/{last_run_id + 1}")


def _run_concurrently(spark: SparkSession, tasks: Sequence[Callable[[], None]]) -> None:
    """Run tasks in threads, each with its own copy of the caller's job group and tags."""
    wrapped_tasks = [inheritable_thread_target(spark)(task) for task in tasks]
    with ThreadPoolExecutor(CONCURRENT_REPORTS) as pool:
        list(pool.map(lambda task: task(), wrapped_tasks))


def write_reports(
    trips: TripYear | DataFrame,
    output_folder: str,
    names: Sequence[str] = tuple(ANNUAL_REPORTS),
    if_exists: IfExists | str = IfExists.ERROR,
) -> dict[str, str]:
    """Build the named reports from raw or prepared trips, writing to ``<output_folder>/<name>``.

    By default, an existing report folder raises an error before any work is done. ``resume``
    continues a run on the same trips, skipping committed reports and replacing incomplete ones.
    ``overwrite`` replaces all requested reports. Returns a mapping from report name to status,
    either ``written`` or ``kept``.
    """
    spark = (trips.records if isinstance(trips, TripYear) else trips).sparkSession
    if_exists = IfExists(if_exists)
    pending = _reports_to_write(spark, output_folder, names, if_exists)
    if pending:
        grains = [BATCH_REPORTS[name].grain for name in pending]
        resume = if_exists is IfExists.RESUME
        summaries = _summaries(
            spark, trips, f"{output_folder}/{SUMMARY_FOLDER}", grains, resume
        )

        def build_and_write(name: str) -> None:
            start_time = time.monotonic()
            builder, grain = BATCH_REPORTS[name]
            report_df = builder(spark, summaries[grain])
            write_report(
                report_df, f"{output_folder}/{name}", if_exists is not IfExists.ERROR
            )
            logger.info("Wrote %s in %.1f s", name, time.monotonic() - start_time)

        _run_concurrently(spark, [partial(build_and_write, name) for name in pending])
    return {name: WRITTEN if name in pending else SKIPPED for name in names}


def run_annual_reports(
    spark: SparkSession,
    trip_folder: str,
    lookup_file: str,
    output_folder: str,
    year: int = DEFAULT_YEAR,
    if_exists: IfExists | str = IfExists.ERROR,
) -> dict[str, str]:
    """Read the year's CSV files, prepare the trips and write all the annual reports."""
    trips = read_csv_year(spark, trip_folder, lookup_file, year)
    return write_reports(trips, output_folder, if_exists=if_exists)


def _find_measure_index(header: Sequence[str]) -> int:
    """Return the column index of a report's primary measure."""
    for prefix in ("trip_count", "avg_", "max_", "trip_distance"):
        for index, column in enumerate(header):
            if column.startswith(prefix):
                return index
    raise ValueError(f"No figure among the columns {', '.join(header)}")


def compute_control_totals(
    spark: SparkSession,
    output_folder: str,
    names: Sequence[str] = tuple(ANNUAL_REPORTS),
) -> DataFrame:
    """Compute control totals in one scan of the written reports, to reconcile runs or copies.

    Returns ``row_count`` and ``measure_sum`` for each ``report``. ``measure_sum`` sums the primary
    measure: the first available of trip count, average, maximum and distance.
    """
    folders = {name: f"{output_folder}/{name}" for name in names}
    measure_indexes = {
        name: _find_measure_index(read_header(spark, path))
        for name, path in folders.items()
    }
    fields = [f"field_{index}" for index in range(max(measure_indexes.values()) + 1)]
    reports_df = read_report(
        spark, list(folders.values()), ", ".join(f"{f} string" for f in fields)
    )

    index_by_report = nested_literal(measure_indexes, "map<string, int>")
    report_name = F.split_part("_metadata.file_path", F.lit("/"), F.lit(-2))
    measure = F.array(*fields)[index_by_report[report_name]].cast("double")
    measures_df = reports_df.select(
        report_name.alias("report"), F.lit(1).alias("row"), measure.alias("figure")
    )
    return (
        measures_df.unionByName(
            create_names_df(spark, "report", names), allowMissingColumns=True
        )
        .groupBy("report")
        .agg(F.count("row").alias("row_count"), F.sum("figure").alias("measure_sum"))
    )


def csv_report_roundtrip(spark: SparkSession, source: ReportSource) -> DataFrame:
    """Write the pickup zone ranking to a new CSV folder and read it back."""
    report_df = zones.pickup_zones(spark, source)
    folder = new_scratch_path(spark, "pickup_zones")
    write_report(report_df, folder)
    return read_report(spark, folder, report_df.schema)
