"""Reports for the player page: leaderboards, comparisons, matchups and career progress."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    count,
    count_distinct,
    desc,
    try_divide,
)

from wicketlake.functions.ratios import ratio_or_zero, rounded_ratio
from wicketlake.models.intermediate import (
    BALLS_PER_OVER,
    BATTING_TOTALS,
    BOWLING_TOTALS,
)
from wicketlake.models.registry import Models
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.operators.ranking import top_n
from wicketlake.operators.sequences import Fold, aggregate_preceding_rows
from wicketlake.reports.slicers import (
    ALL,
    Slicers,
    filter_balls,
    filter_performances,
    filter_roster_entries,
)

QUALIFYING_BALLS = 60


def player_aggregates() -> list[Column]:
    """Return expressions that sum each batting and bowling column, keeping the column names."""
    return [F.sum(name).alias(name) for name in (*BATTING_TOTALS, *BOWLING_TOTALS)]


def player_rates() -> dict[str, Column]:
    """Return unrounded rates derived from ``player_aggregates``; 0 if the ball count is zero."""
    return {
        "strike_rate": ratio_or_zero(100 * col("runs_scored"), col("balls_faced")),
        "economy_rate": ratio_or_zero(
            BALLS_PER_OVER * col("runs_conceded"), col("balls_bowled")
        ),
    }


def leaderboard(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return each player's totals, sorted by runs descending.

    Rates are rounded, and are null if the ball count is zero.
    """
    totals = (
        filter_performances(models, slicers)
        .groupBy("player_name")
        .agg(*player_aggregates())
    )
    strike_rate = rounded_ratio(100 * col("runs_scored"), col("balls_faced"), 2)
    economy_rate = rounded_ratio(
        BALLS_PER_OVER * col("runs_conceded"), col("balls_bowled"), 2
    )
    return totals.select(
        "player_name",
        col("runs_scored").alias("runs"),
        "wickets",
        "balls_faced",
        "runs_conceded",
        "balls_bowled",
        strike_rate.alias("strike_rate"),
        economy_rate.alias("economy_rate"),
    ).orderBy(desc("runs"), "player_name")


def top_players(models: Models, slicers: Slicers = ALL, keep: int = 10) -> DataFrame:
    """Return the top ``keep`` run scorers and wicket takers as two leaderboards."""
    leaderboards = leaderboard(models, slicers).unpivot(
        "player_name", ["runs", "wickets"], "board", "total"
    )
    ranked = top_n(leaderboards, "total", "player_name", keep, within=["board"])
    return ranked.select("board", "position", "player_name", "total")


def totals_by_team(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return totals per team and rostered player; null if the player never batted or bowled."""
    rosters = filter_roster_entries(models, slicers).select(
        "match_id", "player_name", "team_name"
    )
    return (
        rosters.join(
            filter_performances(models, slicers), ["match_id", "player_name"], "left"
        )
        .groupBy("team_name", "player_name")
        .agg(count("*").alias("matches"), *player_aggregates())
        .withColumns(player_rates())
        .withColumnRenamed("wickets", "wickets_taken")
    )


def comparison(
    models: Models,
    slicers: Slicers = ALL,
    min_balls_faced: int = QUALIFYING_BALLS,
    min_balls_bowled: int = QUALIFYING_BALLS,
) -> DataFrame:
    """Return totals, rates and profiles for players who meet either minimum ball count."""
    qualified = (
        filter_performances(models, slicers, picked_only=True)
        .groupBy("player_name")
        .agg(*player_aggregates())
        .filter(
            (col("balls_faced") >= min_balls_faced)
            | (col("balls_bowled") >= min_balls_bowled)
        )
    )
    return (
        qualified.join(models["dim_player"], "player_name", "left")
        .select(
            "player_name",
            "playing_role",
            "nationality",
            *BATTING_TOTALS,
            *BOWLING_TOTALS,
        )
        .withColumns(player_rates())
    )


def matchups(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return each batter's statistics against each bowler they faced."""
    matchup_stats = (
        filter_balls(models, slicers)
        .groupBy("batter", "bowler")
        .agg(
            count_distinct("match_id").alias("matches"),
            F.sum("batter_runs").alias("runs"),
            F.sum("is_ball_faced").alias("balls_faced"),
            F.sum("is_four").alias("fours"),
            F.sum("is_six").alias("sixes"),
            F.sum("bowler_wickets").alias("wickets"),
        )
        .withColumn("strike_rate", try_divide(100 * col("runs"), "balls_faced"))
    )
    measure_columns = matchup_stats.columns[2:]
    for role in ("batter", "bowler"):
        role_lookup = models["dim_player"].select(
            col("player_name").alias(role), col("playing_role").alias(f"{role}_role")
        )
        matchup_stats = left_join_lookup(matchup_stats, role_lookup, [role])
    return matchup_stats.select(
        "batter", "bowler", "batter_role", "bowler_role", *measure_columns
    )


def career_progress(
    models: Models, slicers: Slicers = ALL, recent_matches: int = 5
) -> DataFrame:
    """Return running totals per player and match, plus runs over the last ``recent_matches``.

    Totals accumulate in date order. Matches without a date are excluded.
    """
    match_dates = models["fact_matches"].select("match_id", "match_date").dropna()
    appearances = (
        filter_performances(models, slicers)
        .join(match_dates, "match_id")
        .select("player_name", "match_id", "match_date", "runs_scored", "wickets")
    )
    prior_totals = aggregate_preceding_rows(
        appearances,
        keys=["player_name"],
        order=["match_date", "match_id"],
        matches_before=Fold.count(),
        runs_before=Fold.total("runs_scored"),
        wickets_before=Fold.total("wickets"),
        scores_before=Fold.last_values("runs_scored", recent_matches - 1),
    )
    return prior_totals.select(
        "player_name",
        "match_id",
        "match_date",
        (col("matches_before") + 1).alias("appearance"),
        (col("runs_before") + col("runs_scored")).alias("career_runs"),
        (col("wickets_before") + col("wickets")).alias("career_wickets"),
        aggregate("scores_before", "runs_scored", lambda acc, x: acc + x).alias(
            "recent_runs"
        ),
    )
