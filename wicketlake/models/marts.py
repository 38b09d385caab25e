"""Analytics layer: five dimensions, four fact tables and two bridge tables.

Surrogate keys are hashes of natural keys, so marts need no joins to look them up. Rows that would
fail a data test are retained; ``wicketlake.quality`` reports them.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    isnull,
    struct,
    when,
)

from wicketlake.functions.keys import surrogate_key
from wicketlake.functions.payload import parse_rounded_integer
from wicketlake.functions.reuse import Columns, built_once
from wicketlake.operators.preference import (
    newest_first,
    nulls_last,
    deduplicate_by_rank,
)

FINAL_STAGE = "final"


def fact_matches(results: DataFrame) -> DataFrame:
    """Return one row per match. ``winner_key`` is the only nullable key (null if no team won)."""
    return results.select(*_match_fact_columns())


def fact_deliveries(flagged_deliveries: DataFrame) -> DataFrame:
    """Return one row per delivery, with foreign keys to match, batter, bowler and batting team."""
    roles = ("batter", "bowler", "batting_team")
    return flagged_deliveries.drop("is_non_boundary", "file_hash").select(
        surrogate_key("delivery_id").alias("delivery_key"),
        surrogate_key("match_id").alias("match_key"),
        *(surrogate_key(name).alias(f"{name}_key") for name in roles),
        "*",
    )


def fact_player_performance(totals: DataFrame) -> DataFrame:
    """Return one row per match and player who batted or bowled, even if not on a roster."""
    grain = ("match_id", "player_name")
    return totals.select(
        *grain,
        surrogate_key(*grain).alias("performance_key"),
        surrogate_key("match_id").alias("match_key"),
        surrogate_key("player_name").alias("player_key"),
        *(name for name in totals.columns if name not in grain),
    )


def fact_season_results(results: DataFrame) -> DataFrame:
    """Return one row per season. ``champion`` requires exactly one final, with a winner."""
    is_final = col("event_stage") == FINAL_STAGE
    seasons = (
        results.filter(isnotnull("season"))
        .groupBy("season")
        .agg(
            count_if(is_final).alias("finals"),
            F.min(when(is_final, struct("match_winner", "match_id"))).alias("final"),
        )
    )
    has_champion = (col("finals") == 1) & isnotnull("final.match_winner")
    return seasons.select(
        "season",
        surrogate_key("season").alias("season_key"),
        when(has_champion, col("final.match_winner")).alias("champion"),
        when(has_champion, col("final.match_id")).alias("final_match_id"),
    )


def dim_match(results: DataFrame) -> DataFrame:
    """Return one row per match, for slicing the delivery, performance and bridge tables."""
    return fact_matches(results).drop("winner_key")


def dim_season(results: DataFrame) -> DataFrame:
    """Return one row per season. Labels remain strings because a season can span two years."""
    seasons = results.select("season").dropna().distinct()
    return seasons.select(
        "season",
        surrogate_key("season").alias("season_key"),
        parse_rounded_integer(col("season")).alias("season_number"),
    )


def dim_venue(results: DataFrame) -> DataFrame:
    """Return one row per venue in the current matches. Venue names are case-sensitive."""
    venues = results.select("venue").dropna().distinct()
    return venues.select(
        "venue",
        surrogate_key("venue").alias("venue_key"),
        col("venue").alias("standardized_venue"),
    )


def dim_player(stg_players: DataFrame) -> DataFrame:
    """Return one row per player, keyed by name because deliveries have no other player ID."""
    return stg_players.select(
        "player_name",
        surrogate_key("player_name").alias("player_key"),
        "player_id",
        "playing_role",
        "nationality",
        "source_file",
        "loaded_at",
    )


def dim_team(stg_teams: DataFrame, results: DataFrame) -> DataFrame:
    """Return each team's latest feed record, or a name-only row if it appears only in matches."""
    match_teams = results.select(
        explode(array("team_1", "team_2")).alias("team_name")
    ).dropna()
    rank = struct(
        isnull("loaded_at"),
        newest_first("loaded_at"),
        "team_id",
        "file_hash",
        nulls_last("short_name"),
        "source_file",
    )
    candidates = stg_teams.unionByName(match_teams, allowMissingColumns=True)
    return deduplicate_by_rank(candidates, ["team_name"], rank).select(
        "team_name",
        surrogate_key("team_name").alias("team_key"),
        coalesce("team_id", surrogate_key("team_name")).alias("team_id"),
        "short_name",
        "source_file",
        "loaded_at",
    )


def explode_match_teams(results: DataFrame) -> DataFrame:
    """Unpivot each match to one row per team, adding ``team_name``, ``opponent`` and ``is_win``."""
    unpivot_expr = "stack(2, team_1, team_2, team_2, team_1) AS (team_name, opponent)"
    is_win = "if(team_name = match_winner, 1, 0) AS is_win"
    return results.selectExpr("*", unpivot_expr).selectExpr("*", is_win)


def bridge_match_team(results: DataFrame) -> DataFrame:
    """Return exactly two rows per match, even if a team is null or both teams are the same."""
    return explode_match_teams(results).select(
        surrogate_key("match_id", "team_name").alias("match_team_key"),
        surrogate_key("match_id").alias("match_key"),
        surrogate_key("team_name").alias("team_key"),
        "match_id",
        "team_name",
        "opponent",
        "is_win",
    )


def bridge_player_match_team(rosters: DataFrame) -> DataFrame:
    """Return one row per roster entry, including players who neither batted nor bowled."""
    return rosters.select(
        "*",
        surrogate_key("match_id", "player_name").alias("player_match_key"),
        surrogate_key("match_id").alias("match_key"),
        surrogate_key("player_name").alias("player_key"),
        surrogate_key("team_name").alias("team_key"),
    )


@built_once
def _match_fact_columns() -> Columns:
    dimensions = ("season", "venue", "team_1", "team_2")
    return (
        "match_id",
        surrogate_key("match_id").alias("match_key"),
        *(surrogate_key(name).alias(f"{name}_key") for name in dimensions),
        when(isnotnull("match_winner"), surrogate_key("match_winner")).alias(
            "winner_key"
        ),
        "match_date",
        *dimensions,
        "toss_winner",
        "toss_decision",
        "winner",
        "eliminator",
        "match_winner",
        "result_type",
        "result_method",
        "win_by_runs",
        "win_by_wickets",
        "source_file",
        "loaded_at",
    )
