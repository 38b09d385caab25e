"""Tests for table replacement, multi-table commits and upserts by key."""

import os
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col, lit

from tests.comparing import assert_same_rows
from wicketlake.storage.keyed_tables import KeyedTableSpec, KeyedTables
from wicketlake.storage.scratch import materialize, working_copy
from wicketlake.storage.table_group import ConcurrentChangeError, TableGroup
from wicketlake.storage.warehouse import Layer, Warehouse


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")

    assert all(
        checkpoint_dir in file
        for file in materialize(spark.range(3), "numbers").inputFiles()
    )
    with working_copy(spark.range(3)) as copy_df:
        file = Path(copy_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(checkpoint_dir) and file.exists()
    assert not file.exists()


def test_replace_overwrites_table_even_with_no_rows_or_new_schema(spark, tmp_path):
    warehouse = Warehouse(
        spark, os.path.relpath(tmp_path / "it's a 100% odd path"), "replaced"
    )

    def read_catalog_table():
        return spark.table("replaced_analytics.numbers")

    warehouse.replace(Layer.ANALYTICS, "numbers", spark.range(5))
    warehouse.replace(
        Layer.ANALYTICS, "numbers", spark.range(7, 8).withColumn("word", lit("x"))
    )
    assert_same_rows(read_catalog_table(), [(7, "x")])

    warehouse.replace(
        Layer.ANALYTICS, "numbers", spark.range(9).distinct().filter("id < 0")
    )
    assert read_catalog_table().isEmpty()
    assert warehouse.read(Layer.ANALYTICS, "numbers").columns == ["id"]


def test_failed_write_preserves_existing_table(spark, warehouse):
    warehouse.replace(Layer.ANALYTICS, "numbers", spark.range(2))
    failing_df = spark.range(100).filter(
        assert_true(col("id") < 99, "made to fail").isNull()
    )

    with pytest.raises(Exception, match="made to fail"):
        warehouse.replace(Layer.ANALYTICS, "numbers", failing_df)

    assert_same_rows(warehouse.read(Layer.ANALYTICS, "numbers"), [(0,), (1,)])


def test_concurrent_commit_from_stale_version_is_rejected(spark, tmp_path):
    first = TableGroup(spark, str(tmp_path))
    second = TableGroup(spark, str(tmp_path))

    first.commit({"numbers": ["first"]})
    with pytest.raises(ConcurrentChangeError):
        second.commit({"numbers": ["second"]})

    assert TableGroup(spark, str(tmp_path)).locations("numbers") == ["first"]


def test_upserts_and_deletes_survive_merging_and_compaction(spark, tmp_path):
    specs = {
        "heads": KeyedTableSpec(("key",)),
        "details": KeyedTableSpec(("key",), owner="heads"),
    }
    changes = [
        {"a": [1, 2], "b": [3], None: [4], "c": [5]},
        {"a": [6], "d": [7]},
        {"b": [], None: [8, 8]},
        {"d": [], "e": [9]},
        {"b": [10]},
    ]
    expected_state = {}

    def open_tables() -> KeyedTables:
        return KeyedTables(spark, str(tmp_path), specs, max_changes=2)

    def build_rows(state: dict) -> dict[str, list[tuple]]:
        return {
            "heads": [(key, len(values)) for key, values in state.items()],
            "details": [
                (key, value) for key, values in state.items() for value in values
            ],
        }

    def assert_expected_state() -> None:
        for table, expected_rows in build_rows(expected_state).items():
            assert_same_rows(open_tables().read(table), expected_rows)

    for change in changes:
        tables = open_tables()
        for table, new_rows in build_rows(change).items():
            tables.stage(
                table, spark.createDataFrame(new_rows, "key string, value int")
            )
        tables.commit()
        expected_state |= change
        assert_expected_state()

    keys_df = spark.createDataFrame(
        [(None, 0), ("a", 0), ("z", 0)], "key string, value int"
    )
    assert_same_rows(open_tables().lookup("heads", keys_df), [(None, 2), ("a", 1)])

    open_tables().stage("heads", keys_df)
    open_tables().compact()
    assert_expected_state()


def test_replace_with_same_schema_keeps_catalog_entry(spark, warehouse, monkeypatch):
    warehouse.replace(Layer.ANALYTICS, "numbers", spark.range(2), "Numbers.").collect()
    monkeypatch.delattr(type(spark.catalog), "createTable")

    replaced_df = warehouse.replace(
        Layer.ANALYTICS, "numbers", spark.range(5, 6), "Numbers."
    )

    assert_same_rows(replaced_df, [(5,)])
