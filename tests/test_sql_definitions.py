"""Every query that has a SQL definition gives that definition's result."""

import pytest

from tests.support import assert_matches_sql, run_concurrently
from tripmill.catalog import QUERIES
from tripmill.jobs.curation import curated_trip_table
from tripmill.jobs.monthly_table import enriched_table_by_month
from tripmill.jobs.quarantine import rejected_trips
from tripmill.jobs.report_batch import csv_report_roundtrip
from tripmill.plans.quality import csv_load_audit
from tripmill.sql_definitions import SQL_FILES, load_sql_definition

JOBS = (
    csv_load_audit,
    csv_report_roundtrip,
    curated_trip_table,
    enriched_table_by_month,
    rejected_trips,
)
QUERIES_WITH_SQL = [
    query for query in (*QUERIES.values(), *JOBS) if query.__name__ in SQL_FILES
]


@pytest.fixture(scope="module")
def comparisons(spark, any_tables):
    def compare(query):
        assert_matches_sql(
            query(spark, any_tables), any_tables, load_sql_definition(query.__name__)
        )

    return run_concurrently(compare, QUERIES_WITH_SQL)


@pytest.mark.parametrize("query", QUERIES_WITH_SQL, ids=lambda query: query.__name__)
def test_query_matches_its_definition(comparisons, query):
    comparisons[query].result()


def test_only_the_file_readers_have_definitions_without_a_query():
    unclaimed = SQL_FILES.keys() - {query.__name__ for query in QUERIES_WITH_SQL}
    assert unclaimed == {"parsed_trip_lines", "parsed_zone_lines"}
