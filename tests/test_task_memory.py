"""Tests for task peak memory and record counts, using metrics from Spark's event log."""

import json
from collections import defaultdict
from concurrent.futures import ProcessPoolExecutor
from datetime import datetime, timedelta
from multiprocessing import get_context

import pytest

from tests.conftest import FAST_JIT_OPTIONS
from tests.support import ZONES, trip, write_tables
from tripmill import TripYear
from tripmill.jobs.curation import curated_trip_table
from tripmill.jobs.monthly_table import enriched_table_by_month
from tripmill.plans.quality import trip_quality_by_month
from tripmill.schema import TRIP_SCHEMA
from tripmill.session import build_session
from tripmill.sources.tables import read_table
from tripmill.streaming.live_tables import LivePreparedTrips
from tripmill.workspace import new_scratch_path

TRIP_COUNT = 100_000

# Lower bound on the in-memory size of the trips: eight bytes per field.
TRIP_BYTES = TRIP_COUNT * len(TRIP_SCHEMA) * 8


def streamed_trips(spark, folder):
    reader = spark.readStream.schema(TRIP_SCHEMA).option(
        "pathGlobFilter", "trips.parquet"
    )
    trips = TripYear(reader.parquet(folder), read_table(spark, folder, "zones"))
    table = LivePreparedTrips(spark, new_scratch_path(spark, "live"))
    table.catch_up(trips)
    assert table.read().count() == TRIP_COUNT
    return table.read().limit(1)


JOBS = [
    curated_trip_table,
    trip_quality_by_month,
    enriched_table_by_month,
    streamed_trips,
]


def run_jobs(folder):
    spark = build_session(
        {
            "spark.master": "local[1]",
            "spark.sql.shuffle.partitions": "1",
            "spark.buffer.pageSize": "1m",
            "spark.checkpoint.dir": str(folder / "shared"),
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(folder / "events"),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
        }
    )
    with spark:
        for job in JOBS:
            spark.sparkContext.setLocalProperty("job", job.__name__)
            job(spark, str(folder / "input")).collect()


@pytest.fixture(scope="module")
def task_metrics(tmp_path_factory):
    """Return task metrics by job name, for input that covers all months but is skewed to June."""
    folder = tmp_path_factory.mktemp("task_memory")
    (folder / "events").mkdir()
    pickup_times = [datetime(2017, month, 28) for month in range(1, 13)] * 2
    pickup_times += [
        datetime(2017, 6, 1) + timedelta(seconds=n)
        for n in range(TRIP_COUNT - len(pickup_times))
    ]
    write_tables(folder / "input", trips=map(trip, pickup_times), zones=ZONES)
    # Event logging can only be enabled on a new session, which requires a separate process.
    with ProcessPoolExecutor(1, get_context("spawn")) as pool:
        pool.submit(run_jobs, folder).result()

    (event_log,) = (folder / "events").glob("local-*")
    job_by_stage = {}
    metrics_by_job = defaultdict(list)
    for event in map(json.loads, event_log.read_text().splitlines()):
        if event["Event"] == "SparkListenerStageSubmitted":
            job_by_stage[event["Stage Info"]["Stage ID"]] = event["Properties"]["job"]
        elif event["Event"] == "SparkListenerTaskEnd" and "Task Metrics" in event:
            metrics_by_job[job_by_stage[event["Stage ID"]]].append(
                event["Task Metrics"]
            )
    return metrics_by_job


@pytest.mark.parametrize("job", [job.__name__ for job in JOBS])
def test_peak_task_memory_is_below_input_size(task_metrics, job):
    assert (
        0
        < max(task["Peak Execution Memory"] for task in task_metrics[job])
        < TRIP_BYTES
    )


def test_curation_reads_valid_trips_five_times_and_writes_them_once(task_metrics):
    tasks = task_metrics[curated_trip_table.__name__]
    assert (
        TRIP_COUNT
        < sum(task["Input Metrics"]["Records Read"] for task in tasks)
        < 5.1 * TRIP_COUNT
    )
    assert (
        TRIP_COUNT
        <= sum(task["Output Metrics"]["Records Written"] for task in tasks)
        < 1.1 * TRIP_COUNT
    )
