"""Tests that each task sorts a bounded number of match documents, regardless of split size."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import spark_partition_id

from tests.builders import ball, innings, match, raw, write_tables
from tests.comparing import assert_same_rows
from wicketlake.cli import JOBS
from wicketlake.models import documents
from wicketlake.models.from_raw import match_models

TEXT_PARSING_JOBS = [
    "player_comparison",
    "current_match_documents",
    "dismissal_events",
    "stg_deliveries",
    "team_measures",
    "fact_deliveries",
    "int_match_deliveries",
    "dq_relationships",
    "compact_match_copies",
]


@pytest.fixture
def reloaded_dir(tmp_path, monkeypatch):
    """Write two copies each of 265 matches, enough for 53 tasks of 10 documents."""
    monkeypatch.setattr(documents, "TEXTS_PER_TASK", 10)
    document = match(innings(ball(4)))
    rows = [raw(f"m{i}", document, load_day) for i in range(265) for load_day in (0, 1)]
    return write_tables(tmp_path, raw_matches=rows)


def test_documents_from_one_file_are_split_into_bounded_partitions(spark, reloaded_dir):
    documents_df = match_models(spark, reloaded_dir)["current_documents"]

    sizes = [
        row["count"]
        for row in documents_df.groupBy(spark_partition_id()).count().collect()
    ]

    assert sum(sizes) == 265 and max(sizes) <= 20


@pytest.mark.parametrize("name", TEXT_PARSING_JOBS)
def test_documents_are_repartitioned_before_sorting(
    spark, reloaded_dir, monkeypatch, capsys, name
):
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: df.explain() or DataFrameWriter(df)),
    )

    JOBS[name](spark, reloaded_dir).explain()

    num_partitions = max(53, spark.sparkContext.defaultParallelism)
    pattern = rf"hashpartitioning\(match_id[^\n]*, {num_partitions}\), REPARTITION_BY_NUM.*?FileScan"
    subplans = re.findall(pattern, capsys.readouterr().out, re.DOTALL)
    assert subplans and not any("Sort" in subplan for subplan in subplans)


def test_heavily_duplicated_match_is_deduplicated_using_headers(
    spark, tmp_path, monkeypatch, capsys
):
    rows = [raw("m", match(revision=load_day % 7), load_day) for load_day in range(30)]
    data_dir = write_tables(tmp_path, raw_matches=[*rows, *rows, raw("n", match())])
    expected_df = JOBS["current_match_documents"](spark, data_dir)
    monkeypatch.setattr(documents, "TEXTS_PER_TASK", 10)

    actual_df = JOBS["current_match_documents"](spark, data_dir)

    actual_df.explain()
    assert "min_by" not in capsys.readouterr().out
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)
