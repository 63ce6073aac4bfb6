"""Test data builders and result assertions. All trips and locations are synthetic."""

import math
import random
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tripmill import TripYear
from tripmill.schema import CHARGES, TRIP_COLUMNS, TRIP_SCHEMA, ZONE_SCHEMA
from tripmill.sources.tables import TABLE_SCHEMAS
from tripmill.sql_definitions import load_sql_definition

ZONES = [
    (1, "Harbour", "Quay", "Core"),
    (2, "Harbour", "Quay", "Core"),
    (3, "Uplands", 'Mill, "Old"', "Outer"),
    (4, "Unknown", "NA", "N/A"),
    (5, "harbour ", " Écluse ", None),
    (6, None, "Marsh", "Outer"),
    (7, "Uplands", None, "Outer"),
    (8, "", "", ""),
    (2**40, "Uplands", "Summit", "Outer"),
]

HEADER = ",".join(TRIP_COLUMNS)


def trip(
    start: str | datetime | None = "2017-05-10 12:00:00", seconds=600, **fields
) -> dict:
    """Build a trip record starting at ``start``, with ``fields`` overriding the defaults."""
    pickup = datetime.fromisoformat(start) if isinstance(start, str) else start
    has_dropoff = pickup is not None and seconds is not None
    defaults = {
        "vendor_id": 1,
        "pickup_ts": pickup,
        "dropoff_ts": pickup + timedelta(seconds=seconds) if has_dropoff else None,
        "passenger_count": 1,
        "trip_distance": 3.0,
        "rate_code_id": 1,
        "store_and_fwd_flag": "N",
        "pu_location_id": 1,
        "do_location_id": 2,
        "payment_type": 1,
        **dict.fromkeys(CHARGES, 0.0),
        "fare_amount": 10.0,
        "total_amount": 10.0,
    }
    assert fields.keys() <= defaults.keys()
    return defaults | fields


def void_of(record: dict) -> dict:
    """Return the reversal of ``record``: a copy with all non-null amounts negated."""
    amount_cols = [
        name for name in (*CHARGES, "total_amount") if record[name] is not None
    ]
    return record | {name: -record[name] for name in amount_cols}


def make_dirty_trips() -> list[dict]:
    """Build trips with nulls in all columns, unknown ids, bad timestamps, voids and duplicates."""
    rng = random.Random(7)
    location_ids = [zone[0] for zone in ZONES] + [0, -1, 999]
    trips = []
    for _ in range(400):
        record = trip(
            datetime(2017, 1, 1) + timedelta(seconds=rng.randrange(365 * 86_400)),
            rng.choice([-300, 0, 90, 600, 1500, 4000, 86_400, 40 * 86_400]),
            vendor_id=rng.choice([1, 2, 4]),
            passenger_count=rng.choice([0, 1, 2, 144]),
            trip_distance=rng.choice([0.0, -0.0, 0.8, 3.0, 1 / 3, 2469.33]),
            pu_location_id=rng.choice(location_ids),
            do_location_id=rng.choice(location_ids),
            payment_type=rng.choice([1, 2, 3, 5]),
            tip_amount=rng.choice([0.0, 2.66, -1.0]),
            total_amount=rng.choice([10.0, 12.66, 0.0, 7.8, 51_480.45]),
        )
        trips.append(record | {name: None for name in record if rng.random() < 0.08})
    return [
        *trips,
        *map(void_of, trips[:30]),
        *[trip("2017-08-04 23:30:00", 3600)] * 220,
        dict.fromkeys(TRIP_COLUMNS),
        trip("2016-12-31 23:55:00"),
        trip("2017-12-31 23:50:00"),
        trip("2017-01-01 00:00:00"),
        trip("2017-12-31 23:49:59"),
        trip("2017-03-12 02:30:00"),
        trip("2017-11-05 01:30:00", 3600),
        trip("2017-06-01 23:50:00"),
        trip("1970-01-01 00:00:00"),
    ]


def csv_line(record: dict) -> str:
    return ",".join(
        "" if record[name] is None else str(record[name]) for name in TRIP_COLUMNS
    )


def make_malformed_trip_files() -> dict[str, list[str]]:
    """Return synthetic trip CSV lines by file name, including deliberately malformed ones."""
    lines = [csv_line(record) for record in make_dirty_trips()]
    valid_line = csv_line(trip())
    malformed_lines = [
        "",
        "   ",
        "\t",
        HEADER,
        "# export interrupted",
        valid_line.rsplit(",", 5)[0],
        f'{valid_line},"resent, checked"',
        ",".join(f'"{field}"' for field in valid_line.split(",")),
        valid_line.replace("2017-05-10 12:00:00", "2017-02-30 08:15:00"),
        valid_line.replace("3.0", '"12,50"'),
        valid_line.replace(",N,", ", N ,"),
        f"1.5{valid_line[1:]}",
        valid_line.replace("10.0", "12d"),
        "2,2017-01-01 08:14:49",
    ]
    return {
        "a.csv": [HEADER, *lines[:200], *malformed_lines],
        "b two+.csv": [" \t", HEADER.upper(), *lines[200:400]],
        "c.csv": [valid_line, *lines[400:]],
        "c.csv.tmp": [HEADER, *lines[400:420]],
        "d.CSV": [HEADER, valid_line],
        "header_only.csv": [HEADER],
    }


# Synthetic lookup file with deliberately malformed lines and a duplicate key (id 3).
MALFORMED_LOOKUP_LINES = [
    '"Id","District","Name","Service"',
    '1,"Harbour","Quay","Core"',
    "2,Harbour,Quay,Core,renamed",
    "",
    '3,"Uplands","Mill, Old","Outer"',
    "3,Lowlands,Mill,Outer",
    "4,Unknown,NA,N/A",
    '+5,harbour ," Écluse ",""',
    "6,,Marsh",
    ",Harbour,No id,Core",
    "seven,Uplands,Bad id,Outer",
]


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir(parents=True, exist_ok=True)
    for name, lines in files.items():
        (directory / name).write_text(
            "".join(f"{line}\n" for line in lines), encoding="utf-8"
        )
    return str(directory)


def write_trip_file(directory: Path, name: str, trips: Iterable[dict]) -> str:
    write_files(directory, {name: [HEADER, *map(csv_line, trips)]})
    return str(directory / name)


def files_to_rows(files: dict[str, list[str]]) -> list[tuple]:
    return [
        (name, *line)
        for name, lines in files.items()
        for line in enumerate(lines, start=1)
    ]


def make_arrow_table(rows: Iterable[dict | tuple], schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def write_tables(directory: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write the input tables to ``directory`` as Parquet; omitted tables are written empty."""
    directory.mkdir(parents=True, exist_ok=True)
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            directory / f"{name}.parquet",
        )
    return str(directory)


def make_df(
    spark: SparkSession, rows: Iterable[dict | tuple], schema: StructType | str
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def make_trip_year(
    spark: SparkSession, trips: Iterable[dict], zones=ZONES, year=2017
) -> TripYear:
    return TripYear(
        make_df(spark, trips, TRIP_SCHEMA), make_df(spark, zones, ZONE_SCHEMA), year
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL against the input tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in TABLE_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(sql).to_arrow_table()


def prepare_trips_in_pandas(data_dir: str) -> pd.DataFrame:
    """Compute the enriched trips for ``data_dir`` without Spark, for brute-force checks."""
    return run_sql(data_dir, load_sql_definition("enriched_trips")).to_pandas()


def collect_rows(result: DataFrame | pa.Table | Sequence[tuple]) -> list[tuple]:
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return (
        list(zip(*table.to_pydict().values()))
        if isinstance(table, pa.Table)
        else list(table)
    )


def _sort_key(row: tuple) -> tuple:
    values = (
        float(f"{value:.7g}") if isinstance(value, float) else value for value in row
    )
    return tuple((value is None, 0 if value is None else value) for value in values)


def _is_close(actual, expected) -> bool:
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(actual, expected) -> None:
    """Assert that rows match as multisets, with a tolerance for floating-point summation order."""
    actual, expected = (
        sorted(collect_rows(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert len(actual_row) == len(expected_row) and all(
                map(_is_close, actual_row, expected_row)
            ), (actual_row, expected_row)


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    """Assert that column names, types and rows match a DuckDB query on the same tables."""
    actual = result.toArrow()
    expected = run_sql(data_dir, sql)
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


def get_shuffle_row_counts(node):
    """Yield the number of rows written by each shuffle in an executed plan."""
    name = node.getClass().getSimpleName()
    if name == "ShuffleExchangeExec":
        yield node.metrics().apply("shuffleRecordsWritten").value()
    if name == "AdaptiveSparkPlanExec":
        yield from get_shuffle_row_counts(node.executedPlan())
    elif name.endswith("QueryStageExec"):
        yield from get_shuffle_row_counts(node.plan())
    for index in range(node.children().size()):
        yield from get_shuffle_row_counts(node.children().apply(index))


def run_concurrently(func: Callable, cases: Iterable) -> dict[object, Future]:
    """Run all cases in a thread pool, since a small query leaves most cores idle."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(func, case) for case in cases}


def snapshot_mtimes(directory: Path) -> dict[Path, int]:
    """Return the modification time of every file under ``directory``."""
    return {
        path: path.stat().st_mtime_ns for path in directory.rglob("*") if path.is_file()
    }
