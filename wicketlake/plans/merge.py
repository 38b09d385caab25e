"""Incrementally update the three match-level fact tables by rebuilding only changed matches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wicketlake.models import documents, intermediate, marts
from wicketlake.models.registry import Models
from wicketlake.parallel import JobPool
from wicketlake.storage.keyed_tables import KeyedTableSpec, KeyedTables
from wicketlake.storage.scratch import materialize

COPIES_TABLE = "current_copies"
FACT_TABLES = ("fact_matches", "fact_deliveries", "fact_player_performance")


def open_facts(spark: SparkSession, root: str) -> KeyedTables:
    """Open the fact tables and the table that tracks each match's source version."""
    keys = ("match_id",)
    specs = {COPIES_TABLE: KeyedTableSpec(keys)} | dict.fromkeys(
        FACT_TABLES, KeyedTableSpec(keys, owner=COPIES_TABLE)
    )
    return KeyedTables(spark, root, specs)


def merge(
    facts: KeyedTables, raw_matches: DataFrame, team_renames: DataFrame
) -> DataFrame:
    """Upsert newly loaded rows and return ``match_id`` and ``action`` for each changed match.

    A match is ``inserted`` if it is new, and ``updated`` if a new version supersedes the stored
    one. An update replaces all rows of the match, so deliveries and performances removed by a
    correction are deleted. All tables commit atomically, and the merge is idempotent, so it is
    safe to rerun after an interruption or a successful run.
    """
    source = {"raw_matches": raw_matches, "team_renames": team_renames}.__getitem__
    incoming = materialize(Models(source)["current_headers"], "arrived")
    version_cols = ("match_id", "source_revision", "loaded_at", "file_hash")
    existing = facts.lookup(COPIES_TABLE, incoming.select(*version_cols))
    upserts = materialize(documents.select_upserts(incoming, existing), "changed")
    actions = upserts.select(
        "match_id", when(col("is_new"), "inserted").otherwise("updated").alias("action")
    )
    if facts.exist and upserts.isEmpty():
        return actions

    models = Models(source, {"current_headers": upserts})
    with JobPool(raw_matches.sparkSession, 2) as pool:
        small_table_futures = [
            pool.submit(facts.stage, COPIES_TABLE, upserts.select(*version_cols)),
            pool.submit(facts.stage, "fact_matches", models["fact_matches"]),
        ]
        deliveries = facts.stage("fact_deliveries", models["fact_deliveries"])
        totals = intermediate.player_match_totals(deliveries)
        facts.stage("fact_player_performance", marts.fact_player_performance(totals))
    for future in small_table_futures:
        future.result()
    facts.commit()
    return actions
