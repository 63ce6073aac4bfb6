"""Tests for reading and auditing raw CSV files. The malformed lines are synthetic."""

from datetime import datetime

import pytest

from tests.support import (
    HEADER,
    assert_matches_sql,
    assert_same_rows,
    csv_line,
    collect_rows,
    run_sql,
    trip,
    write_files,
    write_trip_file,
)
from tripmill.plans.demand import pickup_borough_share, trips_by_month
from tripmill.plans.zones import pickup_zones_summer
from tripmill.schema import TRIP_SCHEMA
from tripmill.sources.csv_audit import audit_trip_folder
from tripmill.sources.csv_files import read_csv_year, read_trips, read_zones
from tripmill.sql_definitions import load_sql_definition

FIELD_PARSING_CASES = [
    ("vendor_id", "+2", 2),
    ("vendor_id", "1.5", None),
    ("vendor_id", "two", None),
    ("vendor_id", "2147483648", None),
    ("pu_location_id", "2147483648", 2147483648),
    ("pu_location_id", "9" * 20, None),
    ("trip_distance", ".80", 0.8),
    ("trip_distance", '"-3"', -3.0),
    ("total_amount", "5f", 5.0),
    ("total_amount", "12dd", None),
    ("total_amount", "$12.50", None),
    ("total_amount", '"12,50"', None),
    ("total_amount", "NaN", None),
    ("total_amount", "-Infinity", None),
    ("pickup_ts", "2017-03-12 02:30:00", datetime(2017, 3, 12, 2, 30)),
    ("pickup_ts", "2017-02-30 08:15:00", None),
    ("pickup_ts", "2017-03-05 14:0", None),
    ("dropoff_ts", "2017", None),
    ("store_and_fwd_flag", " N", " N"),
    ("store_and_fwd_flag", "NA", "NA"),
    ("store_and_fwd_flag", '"a,\\"', "a,\\"),
    ("store_and_fwd_flag", '"a ""b"", c"', 'a "b", c'),
    ("store_and_fwd_flag", '""', None),
]


def write_lines_to_files(tables_dir, table_name, output_dir):
    """Reconstruct the source files from a table of raw CSV lines."""
    sql = f"SELECT file_name, list(line_text ORDER BY line_no) FROM {table_name} GROUP BY file_name"
    return write_files(output_dir, dict(collect_rows(run_sql(tables_dir, sql))))


def test_read_trips_matches_sql_definition(spark, any_tables, tmp_path):
    trips_df = read_trips(
        spark, write_lines_to_files(any_tables, "trip_csv_lines", tmp_path)
    )
    assert trips_df.schema == TRIP_SCHEMA
    reference_sql = load_sql_definition("parsed_trip_lines")
    assert_matches_sql(
        trips_df,
        any_tables,
        f"SELECT * EXCLUDE (file_name, width) FROM ({reference_sql})",
    )


def test_read_zones_matches_sql_definition(spark, any_tables, tmp_path):
    zones_df = read_zones(
        spark, write_lines_to_files(any_tables, "zone_csv_lines", tmp_path)
    )
    assert_matches_sql(zones_df, any_tables, load_sql_definition("parsed_zone_lines"))


def test_folder_audit_matches_sql_definition(spark, any_tables, tmp_path):
    audit_df = audit_trip_folder(
        spark, write_lines_to_files(any_tables, "trip_csv_lines", tmp_path)
    )
    assert_matches_sql(audit_df, any_tables, load_sql_definition("csv_load_audit"))


def test_audit_includes_zero_byte_files(spark, tmp_path):
    audit_df = audit_trip_folder(spark, write_files(tmp_path, {"empty.csv": []}))
    assert collect_rows(audit_df) == [("empty.csv", 0, 0, 0, 0, 0)]


@pytest.mark.parametrize("column, text, value", FIELD_PARSING_CASES)
def test_parses_field_without_affecting_other_columns(
    spark, tmp_path, column, text, value
):
    write_trip_file(tmp_path, "a.csv", [trip(**{column: text})])
    assert read_trips(spark, str(tmp_path)).toArrow().to_pylist() == [
        trip(**{column: value})
    ]


def test_malformed_lines_do_not_fail_job_or_consume_next_line(spark, tmp_path):
    malformed_lines = ["," * 1_000_000, '1,"unclosed', "#" * 9000, "\x00\x01?"]
    input_dir = write_files(
        tmp_path, {"a.csv": [HEADER, *malformed_lines, csv_line(trip())]}
    )
    assert_same_rows(
        read_trips(spark, input_dir).select("total_amount"), [(None,)] * 4 + [(10.0,)]
    )
    assert collect_rows(audit_trip_folder(spark, input_dir)) == [
        ("a.csv", 5, 4, 4, 0, 1)
    ]


def test_ignores_a_million_extra_fields(spark, tmp_path):
    lines = [
        csv_line(trip()) + extra_field * 1_000_000 for extra_field in (",", ',"a,"')
    ]
    input_dir = write_files(tmp_path, {"a.csv": ["," * 1_000_000, *lines]})
    assert read_trips(spark, input_dir).toArrow().to_pylist() == [trip()] * 2
    assert collect_rows(audit_trip_folder(spark, input_dir)) == [
        ("a.csv", 2, 2, 0, 0, 2)
    ]
    assert read_zones(spark, f"{input_dir}/a.csv").count() == 2


def test_reads_and_audits_files_spark_treats_as_hidden(spark, tmp_path):
    names = ["a.csv", "_b.csv", ".c [1]+.csv"]
    for name in names:
        write_trip_file(tmp_path, name, [trip()])
    assert read_trips(spark, str(tmp_path)).toArrow().to_pylist() == [trip()] * 3
    assert_same_rows(
        audit_trip_folder(spark, str(tmp_path)), [(n, 1, 0, 0, 0, 1) for n in names]
    )


def test_skips_lines_with_only_whitespace_or_control_characters(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a.csv": [HEADER, " \t", "\x00\x01", csv_line(trip())]}
    )
    assert read_trips(spark, input_dir).toArrow().to_pylist() == [trip()]


def test_handles_crlf_line_endings(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(f"{HEADER}\r\n\r\n{csv_line(trip())}\r\n".encode())
    assert read_trips(spark, str(tmp_path)).toArrow().to_pylist() == [trip()]


@pytest.mark.parametrize(
    "report", [trips_by_month, pickup_borough_share, pickup_zones_summer]
)
@pytest.mark.parametrize(
    "lookup", [["3,A,a"], ["3,A,a", "3,B,b"]], ids=["unique", "repeated id"]
)
def test_report_on_csv_files_matches_report_on_prepared_trips(
    spark, odd_trip_folder, tmp_path, lookup, report
):
    write_files(tmp_path, {"zones.csv": ["id,borough,zone", *lookup]})
    trips = read_csv_year(spark, odd_trip_folder, str(tmp_path / "zones.csv"))
    assert_same_rows(report(spark, trips), report(spark, trips.prepared()))


def test_subfolders_are_not_read(spark, tmp_path):
    write_trip_file(tmp_path, "a.csv", [trip()])
    write_trip_file(tmp_path / "lookup", "zones.csv", [trip()])
    write_trip_file(tmp_path / "reports" / "avg_tip", "part-0.csv", [trip()])
    write_trip_file(tmp_path / "year=2016", "old.csv", [trip(vendor_id=2)])
    assert read_trips(spark, str(tmp_path)).toArrow().to_pylist() == [trip()]
    assert collect_rows(audit_trip_folder(spark, str(tmp_path))) == [
        ("a.csv", 1, 0, 0, 0, 1)
    ]
