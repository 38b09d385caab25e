import duckdb
import pytest

from tests.comparing import assert_same_rows
from wicketlake.llm import queries, sql


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (queries.exact_copies, sql.EXACT_COPIES),
        (queries.near_duplicates, sql.NEAR_DUPLICATES),
        (queries.repeated_lines, sql.REPEATED_LINES),
        (queries.benchmark_overlap, sql.BENCHMARK_OVERLAP),
    ],
    ids=["copies", "near copies", "lines", "benchmark"],
)
def test_job_matches_reference_sql(spark, sample_dir, job, statement):
    connection = duckdb.connect()
    for table in ("documents", "benchmark"):
        connection.read_parquet(f"{sample_dir}/{table}.parquet").create_view(table)
    expected = connection.sql(statement).to_arrow_table()

    actual = job(spark, sample_dir).toArrow()

    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)
