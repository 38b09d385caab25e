"""Staging layer: cleans and casts matches, rosters, players and teams without fixing bad data."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    get_json_object,
    isnotnull,
    lit,
    lower,
    md5,
    struct,
    trim,
    when,
)

from wicketlake.functions.payload import clean_text, with_payload_fields
from wicketlake.functions.reuse import Columns, built_once
from wicketlake.models.documents import LINEAGE
from wicketlake.models.team_names import standardize
from wicketlake.operators.preference import newest_first, deduplicate_by_rank

_ISO_DATE_PATTERN = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"

_PLAYER_SCHEMA = "struct<id: string, name: string, player_name: string, role: string, nationality: string>"
_TEAM_SCHEMA = "struct<id: string, name: string, team_name: string, short_name: string>"


def matches(headers: DataFrame, team_renames: DataFrame) -> DataFrame:
    """Return one row per match header. Non-match documents are retained with null fields."""
    team_columns = ("team_1", "team_2", "toss_winner", "winner", "eliminator")
    return standardize(headers.select(*_match_columns()), team_renames, *team_columns)


def rosters(headers: DataFrame, team_renames: DataFrame) -> DataFrame:
    """Return the distinct roster entries, one row per match, player and team."""
    entries = _explode_rosters(headers).select("match_id", "player_name", "team_name")
    return standardize(entries, team_renames, "team_name").distinct()


def players(raw_players: DataFrame, all_headers: DataFrame) -> DataFrame:
    """Return one row per player name, preferring the player feed and falling back to any roster."""
    feed_players = with_payload_fields(raw_players, _PLAYER_SCHEMA).select(
        *_feed_player_columns()
    )
    roster_players = _explode_rosters(all_headers).select(*_roster_player_columns())
    candidates = feed_players.filter("player_name IS NOT NULL").unionByName(
        roster_players, allowMissingColumns=True
    )
    rank = struct(
        "is_from_roster",
        newest_first("loaded_at"),
        "player_id",
        "file_hash",
        "record_id",
    )
    return deduplicate_by_rank(candidates, ["player_name"], rank).drop(
        "record_id", "is_from_roster"
    )


def teams(raw_teams: DataFrame, team_renames: DataFrame) -> DataFrame:
    """Parse the team feed into one row per team and source file."""
    parsed_teams = with_payload_fields(raw_teams, _TEAM_SCHEMA).select(*_team_columns())
    return standardize(parsed_teams, team_renames, "team_name").distinct()


def _explode_rosters(headers: DataFrame) -> DataFrame:
    return (
        headers.selectExpr(
            "match_id", *LINEAGE, "explode(info.players) AS (team_name, names)"
        )
        .selectExpr("*", "explode(names) AS listed_name")
        .withColumn("player_name", clean_text("listed_name"))
        .filter("player_name IS NOT NULL")
    )


@built_once
def _match_columns() -> Columns:
    first_day = trim(get("info.dates", 0))
    return (
        "match_id",
        "source_revision",
        clean_text("info.season").alias("season"),
        lower(clean_text("info.event.stage")).alias("event_stage"),
        when(first_day.rlike(_ISO_DATE_PATTERN), first_day.try_cast("date")).alias(
            "match_date"
        ),
        clean_text("info.venue").alias("venue"),
        get("info.teams", 0).alias("team_1"),
        get("info.teams", 1).alias("team_2"),
        lower(clean_text("info.toss.decision")).alias("toss_decision"),
        col("info.toss.winner").alias("toss_winner"),
        "info.outcome.winner",
        "info.outcome.eliminator",
        clean_text("info.outcome.result").alias("result_type"),
        clean_text("info.outcome.method").alias("result_method"),
        col("info.outcome.by.runs").alias("win_by_runs"),
        col("info.outcome.by.wickets").alias("win_by_wickets"),
        *LINEAGE,
    )


@built_once
def _feed_player_columns() -> Columns:
    # Fall back to player_name only if name is missing or null, not if it is blank or mistyped.
    has_name = isnotnull("name") | get_json_object("raw_payload", "$.name").isNotNull()
    name = when(has_name, col("name")).otherwise(col("player_name"))
    return (
        clean_text(name).alias("player_name"),
        coalesce(clean_text("id"), "record_id").alias("player_id"),
        clean_text("role").alias("playing_role"),
        clean_text("nationality").alias("nationality"),
        *LINEAGE,
        "record_id",
        lit(False).alias("is_from_roster"),
    )


@built_once
def _roster_player_columns() -> Columns:
    return (
        "player_name",
        md5("listed_name").alias("player_id"),
        *LINEAGE,
        col("match_id").alias("record_id"),
        lit(True).alias("is_from_roster"),
    )


@built_once
def _team_columns() -> Columns:
    return (
        coalesce(clean_text("id"), "record_id").alias("team_id"),
        coalesce("name", "team_name", "record_id").alias("team_name"),
        clean_text("short_name").alias("short_name"),
        *LINEAGE,
    )
