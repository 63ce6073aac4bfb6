import pytest

from tests.support import ZONES, collect_rows, trip, write_tables, write_trip_file
from tripmill.cli import main
from tripmill.jobs.monthly_table import read_monthly_table
from tripmill.sources.report_folders import read_report
from tripmill.streaming.live_tables import LiveTripsByMonth


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args):
        main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_cli


@pytest.fixture
def inbox(tmp_path):
    write_trip_file(
        tmp_path / "in", "a.csv", [trip(), trip(), trip("2018-07-01 10:00:00")]
    )
    return ["--input", tmp_path / "in"]


@pytest.fixture
def files(inbox, odd_lookup_file):
    return [*inbox, "--lookup", odd_lookup_file]


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "out")


def test_list(run):
    assert "avg_tip: Mean tip per trip over all payment types.\n" in run("list")


def test_query_on_files_with_year_option(spark, run, files, output):
    run("query", "trips_by_month", *files, "--year", 2018, "--output", output)
    assert collect_rows(read_report(spark, output, "month int, trips int")) == [(7, 1)]


def test_query_on_tables(run, tmp_path):
    tables_dir = write_tables(tmp_path, trips=[trip(total_amount=12.25)])
    assert "12.25" in run("query", "avg_total", "--input", tables_dir)


def test_sql(run, files):
    assert "Quay" in run("sql", "SELECT DISTINCT pu_zone FROM trip_data", *files)


def test_reports_fail_on_existing_output_unless_resuming(run, files, output, capsys):
    command = ["reports", *files, "--output", output, "--only", "avg_tip"]
    assert run(*command) == "avg_tip: written\n"
    with pytest.raises(SystemExit, match="1"):
        run(*command)
    assert "already holds: avg_tip" in capsys.readouterr().err
    resume_stdout = run(*command, "avg_total", "--if-exists", "resume")
    assert resume_stdout == "avg_tip: kept\navg_total: written\n"


def test_store_reload_and_report(spark, run, files, output, tmp_path):
    run("store", *files, "--output", output)
    write_trip_file(tmp_path / "in", "b.csv", [trip(), trip("2017-06-01 10:00:00")])
    run("store", *files, "--output", output, "--month", 5)
    assert read_monthly_table(spark, output).count() == 3

    run(
        "reports",
        "--stored",
        "--input",
        output,
        "--output",
        tmp_path,
        "--only",
        "trips_by_month",
    )
    assert collect_rows(
        read_report(spark, f"{tmp_path}/trips_by_month", "m int, n int")
    ) == [(5, 3)]


def test_quarantine(run, files, output):
    assert "outside_year" in run("quarantine", *files, "--output", output)


def test_audit(run, inbox):
    assert "|a.csv|3|0|0|1|2|" in run("audit", *inbox).replace(" ", "")


def test_merge(run, inbox, output):
    assert run("merge", *inbox, "--output", output) == "a.csv: loaded\n"
    assert run("merge", *inbox, "--output", output) == ""


def test_invalid_path_fails_without_writing_output(run, files, output, tmp_path):
    invalid_commands = [
        ["merge", "--input", tmp_path / "absent"],
        ["reports", *files, "--input", tmp_path],
        ["store", *files, "--month", 5],
    ]
    for command in invalid_commands:
        with pytest.raises(SystemExit, match="1"):
            run(*command, "--output", output)
    assert not (tmp_path / "out").exists()


def test_curate(run, files, output):
    assert "|copy|1|" in run("curate", *files, "--output", output).replace(" ", "")


def test_travel_times(run, tmp_path, output):
    tables_dir = write_tables(tmp_path / "tables", trips=[trip()] * 5, zones=ZONES)
    assert (
        run("travel-times", "--input", tables_dir, "--output", output)
        == "1 pairs stored\n"
    )


def test_watch_matches_batch_counts_with_duplicate_lookup_id(
    spark, run, files, output, tmp_path
):
    write_trip_file(tmp_path / "in", "b.csv", [trip(pu_location_id=3)])
    run("watch", "trips-by-month", *files, "--output", output)
    assert collect_rows(LiveTripsByMonth(spark, output).read()) == [(5, 4)]
    assert "|5|4|" in run("query", "trips_by_month", *files).replace(" ", "")
