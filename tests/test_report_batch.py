import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    collect_rows,
    snapshot_mtimes,
    trip,
    make_trip_year,
)
from tripmill import TripYear
from tripmill.jobs import report_batch
from tripmill.jobs.report_batch import (
    ANNUAL_REPORTS,
    BATCH_REPORTS,
    SUMMARY_FOLDER,
    compute_control_totals,
    run_annual_reports,
    write_reports,
)
from tripmill.sources.csv_files import read_csv_year
from tripmill.sources.report_folders import read_header, read_report, write_report
from tripmill.workspace import materialize

SAMPLE_REPORTS = ["avg_total", "pickup_zones", "trips_by_hour"]


@pytest.fixture(scope="module")
def annual_output(spark, odd_trip_folder, odd_lookup_file, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("annual")
    run_annual_reports(spark, odd_trip_folder, odd_lookup_file, str(output_dir))
    return output_dir


@pytest.fixture(scope="module")
def prepared_files(spark, odd_trip_folder, odd_lookup_file):
    return materialize(
        read_csv_year(spark, odd_trip_folder, odd_lookup_file).prepared(), "trips"
    )


def prepared(spark, num_trips):
    return make_trip_year(spark, [trip()] * num_trips).prepared()


def test_annual_run_writes_44_report_folders(annual_output):
    assert len(ANNUAL_REPORTS) == 44
    assert {folder.name for folder in annual_output.iterdir()} == {
        *ANNUAL_REPORTS,
        SUMMARY_FOLDER,
    }


@pytest.mark.parametrize("name", ANNUAL_REPORTS)
def test_batch_output_matches_standalone_report(
    spark, annual_output, prepared_files, name
):
    expected_df = ANNUAL_REPORTS[name].build(spark, prepared_files)
    assert read_header(spark, str(annual_output / name)) == expected_df.columns
    assert_same_rows(
        read_report(spark, str(annual_output / name), expected_df.schema), expected_df
    )


def test_non_annual_reports_are_written_when_requested(spark, prepared_files, tmp_path):
    names = [name for name in BATCH_REPORTS if name not in ANNUAL_REPORTS]
    write_reports(prepared_files, str(tmp_path), names)
    for name in names:
        expected_df = BATCH_REPORTS[name].build(spark, prepared_files)
        assert_same_rows(
            read_report(spark, str(tmp_path / name), expected_df.schema), expected_df
        )


def test_batch_fails_before_writing_if_output_exists(spark, tmp_path):
    write_reports(prepared(spark, 1), str(tmp_path), SAMPLE_REPORTS[-1:])
    mtimes_before = snapshot_mtimes(tmp_path)
    with pytest.raises(FileExistsError, match="trips_by_hour"):
        write_reports(prepared(spark, 2), str(tmp_path), SAMPLE_REPORTS)
    assert snapshot_mtimes(tmp_path) == mtimes_before


def test_overwrite_replaces_only_requested_reports(spark, tmp_path):
    write_reports(prepared(spark, 1), str(tmp_path), SAMPLE_REPORTS)
    write_reports(prepared(spark, 2), str(tmp_path), ["pickup_zones"], "overwrite")
    assert_same_rows(
        compute_control_totals(spark, str(tmp_path), SAMPLE_REPORTS),
        [("avg_total", 1, 10.0), ("pickup_zones", 1, 2.0), ("trips_by_hour", 1, 1.0)],
    )


def test_resume_skips_completed_reports_and_rewrites_incomplete_ones(spark, tmp_path):
    write_reports(prepared(spark, 3), str(tmp_path), ["avg_total"])
    mtimes_before = snapshot_mtimes(tmp_path / "avg_total")
    (tmp_path / "trips_by_hour").mkdir()
    (tmp_path / "trips_by_hour" / "part-00000.csv").write_text(
        "pu_hour,trip_count\n5,99\n"
    )

    actions = write_reports(prepared(spark, 3), str(tmp_path), SAMPLE_REPORTS, "resume")

    assert actions == {
        "avg_total": "kept",
        "pickup_zones": "written",
        "trips_by_hour": "written",
    }
    assert snapshot_mtimes(tmp_path / "avg_total") == mtimes_before
    assert collect_rows(
        read_report(spark, str(tmp_path / "trips_by_hour"), "h int, n int")
    ) == [(12, 3)]


def test_resume_of_completed_batch_does_not_scan_trips(spark, tmp_path, monkeypatch):
    write_reports(prepared(spark, 1), str(tmp_path), ["avg_tip"])
    monkeypatch.setattr(report_batch, "summarize", lambda *_: pytest.fail("scanned"))
    actions = write_reports(prepared(spark, 1), str(tmp_path), ["avg_tip"], "resume")
    assert actions == {"avg_tip": "kept"}


def test_report_write_error_fails_batch(spark, tmp_path, monkeypatch):
    def raise_disk_full(*_):
        raise OSError("no space left")

    monkeypatch.setattr(report_batch, "write_report", raise_disk_full)
    with pytest.raises(OSError, match="no space left"):
        write_reports(prepared(spark, 1), str(tmp_path), SAMPLE_REPORTS)


def test_resume_after_partial_failure_does_not_rescan_trips(
    spark, tmp_path, monkeypatch
):
    def fail_on_pickup_zones(report, folder, overwrite):
        if folder.endswith("pickup_zones"):
            report = report.withColumn(
                "trip_count", F.raise_error("lost disk").cast("long")
            )
        write_report(report, folder, overwrite)

    trips = make_trip_year(spark, [trip()] * 3)
    with monkeypatch.context() as patch, pytest.raises(Exception, match="lost disk"):
        patch.setattr(report_batch, "write_report", fail_on_pickup_zones)
        write_reports(trips, str(tmp_path), SAMPLE_REPORTS)

    unreadable_df = trips.records.filter(F.raise_error("scanned again").cast("boolean"))
    unreadable_trips = TripYear(unreadable_df, trips.zones)
    actions = write_reports(unreadable_trips, str(tmp_path), SAMPLE_REPORTS, "resume")
    assert actions == {
        "avg_total": "kept",
        "pickup_zones": "written",
        "trips_by_hour": "kept",
    }
    assert_same_rows(
        compute_control_totals(spark, str(tmp_path), SAMPLE_REPORTS),
        [("avg_total", 1, 10.0), ("pickup_zones", 1, 3.0), ("trips_by_hour", 1, 3.0)],
    )


def test_rejects_unknown_report(spark, tmp_path):
    with pytest.raises(ValueError, match="avg_speed"):
        write_reports(prepared(spark, 1), str(tmp_path), ["avg_speed"])


def test_control_totals_cover_reports_without_trips(spark, tmp_path):
    names = ["avg_total", "total_range", "pickup_zones"]
    write_reports(prepared(spark, 0), str(tmp_path), names)
    assert_same_rows(
        compute_control_totals(spark, str(tmp_path), names),
        [("avg_total", 1, None), ("total_range", 1, None), ("pickup_zones", 0, None)],
    )
