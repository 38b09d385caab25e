"""Compare results as multisets of rows, ignoring row order."""

from collections import Counter
from collections.abc import Iterable
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tests.builders import ARROW_SCHEMAS
from wicketlake.models.sql import MODEL_SQL, MODEL_CTES


def row_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row tuple, rounding floats to nine decimal places."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_same_rows(actual, expected) -> None:
    actual_rows = row_multiset(actual)
    expected_rows = row_multiset(expected)
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert not unexpected and not missing, f"unexpected {unexpected}, missing {missing}"


def run_reference_sql(data_dir: str, statement: str) -> pa.Table:
    return (
        _reference_database(data_dir)
        .sql(statement.removeprefix(MODEL_CTES))
        .to_arrow_table()
    )


@cache
def _reference_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Register the input tables in DuckDB and materialize the SQL models once for all queries."""
    connection = duckdb.connect()
    for table in ARROW_SCHEMAS:
        path = Path(data_dir) / f"{table}.parquet"
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).create_view(table)
    for model, statement in MODEL_SQL.items():
        connection.sql(f"CREATE TABLE {model} AS {statement}")
    return connection
