from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    collect_rows,
    snapshot_mtimes,
    trip,
    write_trip_file,
)
from tripmill.jobs.daily_summary import DailySummary

MAY_10 = date(2017, 5, 10)
JUNE_1 = date(2017, 6, 1)
JUNE_TRIP = trip("2017-06-01 08:00:00")


@pytest.fixture
def inbox(tmp_path):
    return tmp_path / "inbox"


@pytest.fixture
def summary(spark, tmp_path, inbox):
    summary = DailySummary(spark, str(tmp_path / "summary"))
    null_location_trip = trip(pu_location_id=None, total_amount=None)
    summary.merge(
        [
            write_trip_file(
                inbox, "may.csv", [trip(total_amount=10.004), null_location_trip]
            )
        ]
    )
    return summary


def test_merges_late_arriving_trips_without_intermediate_rounding(summary, inbox):
    late_trips = [
        trip(total_amount=10.004),
        trip(pu_location_id=None, total_amount=None),
    ]
    summary.merge([write_trip_file(inbox, "june.csv", [JUNE_TRIP, *late_trips])])
    assert_same_rows(
        summary.read(),
        [(MAY_10, 1, 2, 20.01), (MAY_10, None, 2, None), (JUNE_1, 1, 1, 10.0)],
    )


def test_merge_skips_redelivered_file(summary, tmp_path):
    mtimes_before = snapshot_mtimes(tmp_path / "summary")
    assert (
        summary.merge([write_trip_file(tmp_path / "resent", "may.csv", [trip()])]) == []
    )
    assert snapshot_mtimes(tmp_path / "summary") == mtimes_before


def test_merge_folder_loads_only_new_trip_files(summary, inbox):
    write_trip_file(inbox, "may.csv", [trip()] * 5)
    write_trip_file(inbox, "june.csv.tmp", [JUNE_TRIP])
    write_trip_file(inbox, "june [1].csv", [JUNE_TRIP])
    write_trip_file(inbox, "nothing_kept.csv", [trip(None)])
    assert summary.merge_folder(str(inbox)) == ["june [1].csv", "nothing_kept.csv"]
    assert sum(row.trip_count for row in summary.read().collect()) == 3
    assert summary.loaded_files().count() == 3


def test_retry_after_uncommitted_merge_loads_file_exactly_once(
    spark, summary, inbox, tmp_path
):
    rows_before = collect_rows(summary.read())
    june_file = write_trip_file(inbox, "june.csv", [JUNE_TRIP])
    summary.merge([june_file])
    # Remove the _SUCCESS marker to simulate a crash after all data files were written.
    (tmp_path / "summary" / "v000000002" / "rows" / "_SUCCESS").unlink()

    restarted = DailySummary(spark, str(tmp_path / "summary"))
    assert_same_rows(restarted.read(), rows_before)
    assert restarted.merge([june_file, june_file]) == ["june.csv"]
    assert_same_rows(restarted.read(), [*rows_before, (JUNE_1, 1, 1, 10.0)])
    assert_same_rows(restarted.loaded_files(), [("may.csv",), ("june.csv",)])
