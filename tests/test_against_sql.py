"""Check that every job with a SQL equivalent exactly matches its reference query."""

import importlib

import pytest

from tests.comparing import assert_same_rows, run_reference_sql
from wicketlake.cli import JOBS
from wicketlake.parallel import JobPool


def _get_reference_sql(job_name: str) -> str | None:
    """Return the constant named after the job from its sibling ``sql`` module, if defined."""
    sql_module = importlib.import_module(
        JOBS[job_name].__module__.replace(".queries", ".sql")
    )
    return getattr(sql_module, job_name.upper(), None)


def _normalize_type(column_type) -> str:
    """Return the type string without any timestamp time zone, which only affects display."""
    return str(column_type).partition(", tz=")[0]


REFERENCE_SQL = {
    name: _get_reference_sql(name) for name in JOBS if _get_reference_sql(name)
}

# Jobs that return rows even for empty input.
FIXED_ROW_JOBS = [
    "build_star_schema",
    "data_coverage",
    "executive_measures",
    "match_kpis",
    "overview_counts",
    "page_kpis",
    "run_data_tests",
    "season_headlines",
    "source_freshness",
]


@pytest.fixture(scope="module")
def results(request, spark):
    """Run the selected cases concurrently, since one job on small tables leaves most cores idle."""

    def run_job(job_name, data_dir):
        return JOBS[job_name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.parent is request.node
    ]
    with JobPool(spark, 4) as pool:
        yield {
            (case["name"], case["tables"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["tables"])
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        *((name, "awkward_dir") for name in REFERENCE_SQL),
        *((name, "empty_dir") for name in FIXED_ROW_JOBS),
    ],
)
def test_job_matches_reference_sql(request, results, name, tables):
    actual = results[name, tables].result()
    expected = run_reference_sql(request.getfixturevalue(tables), REFERENCE_SQL[name])

    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert list(map(_normalize_type, actual.schema.types)) == list(
        map(_normalize_type, expected.schema.types)
    )
    assert_same_rows(actual, expected)
