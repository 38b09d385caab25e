"""Tests for the warehouse build, incremental merge and refresh."""

from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql.functions import concat, lit, raise_error

from tests.builders import (
    ARROW_SCHEMAS,
    archive,
    ball,
    day,
    downloaded,
    make_dataframe,
    innings,
    landed_file,
    match,
    make_models,
    raw,
    read_table_rows,
    write_tables,
)
from tests.comparing import assert_same_rows, row_multiset, run_reference_sql
from tests.plain_files import landed_files, expected_load_statuses
from wicketlake.ingest import load, publish
from wicketlake.models.registry import MARTS, MODELS
from wicketlake.plans import merge, queries, sql
from wicketlake.plans.build import build, open_models
from wicketlake.plans.refresh import RefreshSettings, refresh, open_run_log
from wicketlake.plans.run_log import RefreshInProgressError
from wicketlake.storage.keyed_tables import KeyedTables
from wicketlake.storage.warehouse import Layer

SAMPLE_MATCH = match(innings(ball(4), ball(1)))
SETTINGS = RefreshSettings(retry_delay=timedelta(0))


def test_build_adds_table_comments_and_isolates_model_failures(spark, warehouse):
    build(warehouse, make_models(spark, SAMPLE_MATCH).__getitem__)

    for name, model in MODELS.items():
        if model.layer:
            table = warehouse.qualified(model.layer, name)
            assert spark.catalog.getTable(table).description
            assert all(
                "comment" in field.metadata for field in spark.table(table).schema
            )
    assert (
        spark.table(warehouse.qualified(Layer.STAGING, "stg_deliveries")).count() == 2
    )

    new_models = make_models(
        spark, SAMPLE_MATCH, match(teams=["Hares", "Voles"]), raw_teams=[raw("1", {})]
    )

    def read_source(name):
        if name != "raw_teams":
            return new_models[name]
        error_expr = raise_error(concat(lit("made to fail "), "record_id")).cast(
            "string"
        )
        return new_models[name].withColumn("raw_payload", error_expr)

    with pytest.raises(Exception, match="made to fail"):
        build(warehouse, read_source)

    stored_models = open_models(warehouse, read_source)
    assert stored_models["fact_matches"].count() == 2
    assert_same_rows(
        stored_models["dim_team"].select("team_name"), [("Owls",), ("Foxes",)]
    )


def test_merge_matches_full_rebuild_when_interrupted_or_rerun(
    spark, tmp_path, monkeypatch
):
    first_batch = [raw(name, SAMPLE_MATCH) for name in ("kept", "corrected", "emptied")]
    second_batch = [
        raw("kept", match(revision=0), 1),
        raw("corrected", match(innings(ball(6, batter="Elm")), revision=2), 1),
        raw("emptied", match(revision=2), 1),
        raw("new", SAMPLE_MATCH, 1),
    ]

    def run_merge(rows):
        facts = merge.open_facts(spark, str(tmp_path))
        renames_df = make_dataframe(spark, "team_renames", [])
        return merge.merge(
            facts, make_dataframe(spark, "raw_matches", rows), renames_df
        )

    def assert_matches_rebuild(rows):
        for fact in merge.FACT_TABLES:
            stored_df = merge.open_facts(spark, str(tmp_path)).read(fact)
            assert_same_rows(stored_df, make_models(spark, raw_matches=rows)[fact])

    run_merge(first_batch)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(KeyedTables, "commit", lambda _: 1 / 0)
        run_merge(second_batch)
    assert_matches_rebuild(first_batch)

    assert_same_rows(
        run_merge(second_batch),
        [("corrected", "updated"), ("emptied", "updated"), ("new", "inserted")],
    )
    assert run_merge(first_batch + second_batch).isEmpty()
    assert_matches_rebuild(first_batch + second_batch)


def test_refresh_builds_marts_from_existing_and_new_rows(spark, awkward_dir, tmp_path):
    tables = {name: read_table_rows(awkward_dir, name) for name in ARROW_SCHEMAS}
    statuses = expected_load_statuses(awkward_dir)
    for file in landed_files(awkward_dir):
        if statuses[file.file_id] == "LOADED":
            tables[f"raw_{file.dataset}"] += [
                raw(record_id, text, file_hash=file.file_hash)
                | {"loaded_at": file.fetched_at}
                for record_id, text in file.records
            ]
    sizes = row_multiset(
        run_reference_sql(write_tables(tmp_path, **tables), sql.BUILD_STAR_SCHEMA)
    )

    report_df = queries.warehouse_refresh(spark, awkward_dir)

    assert_same_rows(report_df, [(*size, False) for size in sizes])


def test_refresh_succeeds_on_valid_data_and_is_idempotent(spark, warehouse):
    freshness = replace(SETTINGS.freshness, as_of=day(31))
    settings = replace(SETTINGS, freshness=freshness, all_column_tests=True)
    initial_file = landed_file(1, "matches.zip", archive(("1.json", SAMPLE_MATCH)))
    cumulative_file = landed_file(
        2, "matches.zip", archive(("1.json", SAMPLE_MATCH), ("2.json", SAMPLE_MATCH))
    )

    def run_refresh() -> dict:
        files_df = downloaded(spark, initial_file, cumulative_file)
        result = refresh(
            warehouse, files_df, make_dataframe(spark, "team_renames", []), settings
        )
        assert (
            result.succeeded
            and open_run_log(warehouse).last_outcome()["status"] == "succeeded"
        )
        return {mart: row_multiset(result.models[mart]) for mart in MARTS}

    marts = run_refresh()

    assert marts["fact_matches"].total() == 2 and marts["fact_deliveries"].total() == 4
    assert run_refresh() == marts
    row_count = sum(rows.total() for rows in marts.values())
    stages_df = (
        open_run_log(warehouse)
        .stages()
        .filter("status = 'pass'")
        .orderBy("run", "position")
    )
    assert [row.accepted for row in stages_df.collect()] == [
        2,
        2,
        3,
        row_count,
        123,
        2,
        2,
        0,
        row_count,
        123,
    ]


def test_refresh_aborts_after_three_failed_stage_attempts(
    spark, warehouse, monkeypatch
):
    attempts = []

    def make_flaky_stage(stage: str, times: int):
        def run_stage(*_):
            attempts.append(stage)
            if attempts.count(stage) <= times:
                raise OSError("made to fail")
            return spark.sql("SELECT true AS published")

        return run_stage

    monkeypatch.setattr(publish, "publish", make_flaky_stage("publish", times=2))
    monkeypatch.setattr(load, "load", make_flaky_stage("load", times=3))
    files_df = downloaded(spark, landed_file(1, "teams.csv", "id\n1\n"))

    with pytest.raises(OSError, match="made to fail"):
        refresh(
            warehouse, files_df, make_dataframe(spark, "team_renames", []), SETTINGS
        )

    outcome = open_run_log(warehouse).last_outcome()
    assert attempts == ["publish"] * 3 + ["load"] * 3
    assert (outcome["status"], outcome["last_stage"]) == ("crashed", "load")
    assert_same_rows(
        open_run_log(warehouse)
        .stages()
        .select("stage", "attempts", "status", "accepted"),
        [
            ("publish", 3, "pass", 1),
            ("validate", 1, "pass", 1),
            ("load", 3, "crashed", None),
        ],
    )
    assert not spark.catalog.tableExists(
        warehouse.qualified(Layer.ANALYTICS, "dim_team")
    )


def test_refresh_is_cancelled_on_timeout(spark, warehouse, monkeypatch):
    monkeypatch.setattr(
        publish, "publish", lambda *_: spark.range(10**15).filter("id < 0").count()
    )
    settings = replace(SETTINGS, time_limit=timedelta(seconds=3))

    with pytest.raises(TimeoutError):
        refresh(
            warehouse,
            downloaded(spark),
            make_dataframe(spark, "team_renames", []),
            settings,
        )

    assert open_run_log(warehouse).last_outcome()["status"] == "crashed"


def test_lock_blocks_concurrent_refresh_until_expired_or_abandoned(warehouse):
    def simulate_killed_run(time_limit: timedelta) -> None:
        open_run_log(warehouse).start(time_limit)

    simulate_killed_run(timedelta(0))
    simulate_killed_run(timedelta(hours=1))
    with pytest.raises(RefreshInProgressError):
        simulate_killed_run(timedelta(hours=1))

    open_run_log(warehouse).abandon()
    with open_run_log(warehouse).exclusive_run(timedelta(hours=1)) as outcome:
        outcome["status"] = "succeeded"

    assert open_run_log(warehouse).last_outcome()["status"] == "succeeded"


def test_stage_timeout_triggers_retry(spark, warehouse, monkeypatch):
    attempts = []

    def run_slow_stage(*_):
        attempts.append(len(attempts))
        spark.range(10**15).filter("id < 0").count()

    monkeypatch.setattr(publish, "publish", run_slow_stage)
    settings = replace(
        SETTINGS, retries=1, stage_time_limits={"publish": timedelta(seconds=1)}
    )

    with pytest.raises(TimeoutError):
        refresh(
            warehouse,
            downloaded(spark),
            make_dataframe(spark, "team_renames", []),
            settings,
        )

    assert attempts == [0, 1] and SETTINGS.time_limit is None


def test_reopened_warehouse_registers_staging_views_with_descriptions(spark, warehouse):
    models = make_models(spark, SAMPLE_MATCH, raw_teams=[raw("1", {"name": "Owls"})])
    build(warehouse, models.__getitem__)

    reopened = replace(warehouse, name="reopened")
    open_models(reopened, {}.__getitem__)

    for name in ("stg_matches", "stg_deliveries", "stg_players", "stg_teams"):
        view = reopened.qualified(Layer.STAGING, name)
        catalog_entry = spark.catalog.getTable(view)
        assert catalog_entry.tableType == "VIEW" and catalog_entry.description
        assert spark.table(view).dtypes == models[name].dtypes
        assert_same_rows(spark.table(view), models[name])
