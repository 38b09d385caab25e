"""Build, refresh and merge jobs that run on a directory of input tables.

Each job returns metrics read back from the tables it wrote. Those tables are temporary unless a
warehouse is passed as ``into`` or a directory as ``root``.
"""

from collections.abc import Mapping
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from wicketlake.plans import merge
from wicketlake.plans.build import build, count_mart_rows
from wicketlake.plans.refresh import (
    RefreshResult,
    RefreshSettings,
    refresh,
    open_run_log,
)
from wicketlake.quality.queries import SNAPSHOT_FRESHNESS
from wicketlake.sources import downloads
from wicketlake.sources.tables import earlier_loads, read_table
from wicketlake.storage.scratch import scratch_folder
from wicketlake.storage.warehouse import Warehouse

LAST_FULL_BUILD = datetime(2025, 6, 24, tzinfo=UTC)
STAGE_MINUTES = {"publish": 30, "validate": 20, "load": 120, "build": 60, "test": 60}


def build_star_schema(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build all layers from the raw tables and return each mart's row count."""
    source = partial(read_table, spark, data_dir)
    return count_mart_rows(build(into or Warehouse.temporary(spark), source))


def warehouse_refresh(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Refresh from landed files; return mart row counts and whether both quality gates passed."""
    result = _run_refresh(into or Warehouse.temporary(spark), data_dir)
    return count_mart_rows(result.models).withColumn("succeeded", lit(result.succeeded))


def refresh_run_log(
    spark: SparkSession,
    data_dir: str,
    stage_minutes: Mapping[str, int] = STAGE_MINUTES,
    into: Warehouse | None = None,
) -> DataFrame:
    """Refresh with stage timeouts and all declared tests, and return this run's stage log.

    The publish and validate stages count files. Load counts accepted records and rejected
    (blocked) files, build counts mart rows, and the test stage counts tests.
    """
    warehouse = into or Warehouse.temporary(spark)
    timeouts = {
        stage: timedelta(minutes=minutes) for stage, minutes in stage_minutes.items()
    }
    result = _run_refresh(
        warehouse, data_dir, stage_time_limits=timeouts, all_column_tests=True
    )
    stages = open_run_log(warehouse).stages().filter(col("run") == result.run)
    return (
        stages.drop("run", "attempts", "seconds")
        .withColumn("time_limit_minutes", col("time_limit_minutes").cast("int"))
        .withColumn("succeeded", lit(result.succeeded))
    )


def merge_corrected_matches(
    spark: SparkSession,
    data_dir: str,
    built_at: datetime = LAST_FULL_BUILD,
    root: str | None = None,
) -> DataFrame:
    """Build the fact tables from rows loaded before ``built_at``, then upsert all later rows.

    Returns each match's merge action and a summary of its rows in the merged fact tables.
    """
    raw_matches = read_table(spark, data_dir, "raw_matches")
    team_renames = read_table(spark, data_dir, "team_renames")
    is_initial_load = col("loaded_at") < lit(built_at)
    facts = merge.open_facts(spark, root or scratch_folder(spark, "facts"))
    merge.merge(facts, raw_matches.filter(is_initial_load), team_renames)
    actions = merge.merge(facts, raw_matches.filter(~is_initial_load), team_renames)

    delivery_totals = (
        facts.read("fact_deliveries")
        .groupBy("match_id")
        .agg(count("*").alias("deliveries"), F.sum("total_runs").alias("total_runs"))
    )
    performance_counts = (
        facts.read("fact_player_performance")
        .groupBy("match_id")
        .agg(count("*").alias("performances"))
    )
    matches = facts.read("fact_matches").select("match_id", "match_winner")
    for details in (
        facts.read(merge.COPIES_TABLE),
        actions,
        delivery_totals,
        performance_counts,
    ):
        matches = matches.join(details, "match_id", "left")
    return matches.select(
        "match_id",
        coalesce("action", lit("unchanged")).alias("action"),
        "file_hash",
        "match_winner",
        "deliveries",
        "performances",
        "total_runs",
    ).fillna(0)


def _run_refresh(warehouse: Warehouse, data_dir: str, **settings) -> RefreshResult:
    return refresh(
        warehouse,
        downloads.from_table(read_table(warehouse.spark, data_dir, "landed_files")),
        read_table(warehouse.spark, data_dir, "team_renames"),
        RefreshSettings(
            SNAPSHOT_FRESHNESS, earlier_loads=earlier_loads(data_dir), **settings
        ),
    )
