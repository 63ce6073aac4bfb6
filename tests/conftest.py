import os

import pytest

from tests.support import (
    MALFORMED_LOOKUP_LINES,
    ZONES,
    files_to_rows,
    make_malformed_trip_files,
    make_dirty_trips,
    write_files,
    write_tables,
)
from tripmill.session import build_session

# Test queries are too short to benefit from the JVM's optimising JIT compiler.
FAST_JIT_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_JIT_OPTIONS,
            # A time zone with DST exposes any expression that converts wall-clock timestamps.
            "spark.sql.session.timeZone": "America/Chicago",
        }
    )


def get_test_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_tables():
    return get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def tables():
    return get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def large_tables():
    return get_test_data_dir("sf0.1")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory):
    return write_tables(
        tmp_path_factory.mktemp("odd"),
        trips=make_dirty_trips(),
        zones=ZONES,
        trip_csv_lines=files_to_rows(make_malformed_trip_files()),
        zone_csv_lines=files_to_rows({"zone_lookup.csv": MALFORMED_LOOKUP_LINES}),
    )


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session", params=["tables", "odd_tables", "empty_tables"])
def any_tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_trip_folder(tmp_path_factory):
    """Write the trip CSV lines of ``odd_tables`` to files and return their directory."""
    return write_files(
        tmp_path_factory.mktemp("trip_files"), make_malformed_trip_files()
    )


@pytest.fixture(scope="session")
def odd_lookup_file(tmp_path_factory):
    """Write the zone lookup CSV lines of ``odd_tables`` to a file and return its path."""
    lookup_dir = write_files(
        tmp_path_factory.mktemp("lookup"), {"zones.csv": MALFORMED_LOOKUP_LINES}
    )
    return f"{lookup_dir}/zones.csv"
