"""Intermediate layer: applies cricket scoring rules to the staging models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    when,
)

from wicketlake.functions.ratios import rounded_ratio
from wicketlake.functions.reuse import Columns, built_once
from wicketlake.models.balls import BALL_POSITION
from wicketlake.models.documents import LINEAGE

BALLS_PER_OVER = 6
OVERS_PER_INNINGS = 20
WICKETS_PER_INNINGS = 10

BATTING_TOTALS = ("runs_scored", "balls_faced", "fours", "sixes")
BOWLING_TOTALS = ("wickets", "runs_conceded", "balls_bowled")

# Delivery columns needed to compute match, team and player totals.
SCORING_COLUMNS = (
    "match_id",
    "batting_team",
    "is_super_over",
    "batter",
    "bowler",
    "batter_runs",
    "total_runs",
    "is_four",
    "is_six",
    "is_wicket",
    "bowler_wickets",
    "bowler_runs_conceded",
    "is_ball_faced",
    "is_illegal_delivery",
)

# Select list that rebuilds stg_deliveries from flagged deliveries, which retain every staged value.
STAGED_BALL_COLUMNS = """
    delivery_id, match_id, innings_number, over_number, ball_number, batting_team, is_super_over,
    batter, bowler, non_striker, batter_runs, extra_runs, total_runs, wides, no_balls, byes,
    leg_byes, penalty_runs, is_non_boundary, is_wicket AS team_wickets, bowler_wickets, player_out,
    dismissal_kind, source_file, file_hash, loaded_at
"""


def match_results(stg_matches: DataFrame) -> DataFrame:
    """Derive each match's result type and winner. Inconsistent rows are left for the data tests."""
    return stg_matches.select(*_result_columns())


def flagged_deliveries(stg_deliveries: DataFrame) -> DataFrame:
    """Add the boundary, wicket and legality flags that downstream aggregations sum."""
    return stg_deliveries.select(*_delivery_flag_columns())


def player_match_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate batting and bowling totals per player and match in one pass over the deliveries."""
    return (
        regular_balls(deliveries)
        .selectExpr(
            "*", "stack(2, true, batter, false, bowler) AS (is_batting, player_name)"
        )
        .groupBy("match_id", "player_name")
        .agg(*_player_aggregates())
        .select("*", *_match_rate_columns())
    )


def match_totals(deliveries: DataFrame) -> DataFrame:
    """Aggregate runs, wickets and delivery counts per match, excluding super overs."""
    return regular_balls(deliveries).groupBy("match_id").agg(*ball_aggregates())


def ball_aggregates() -> list[Column]:
    """Return run, wicket and delivery aggregates. ``deliveries`` includes wides and no-balls."""
    return [
        F.sum("total_runs").alias("total_runs"),
        F.sum("is_wicket").alias("total_wickets"),
        count("*").alias("deliveries"),
    ]


def regular_balls(deliveries: DataFrame) -> DataFrame:
    """Filter out super overs, which are tiebreakers and do not count toward totals."""
    return deliveries.filter("NOT is_super_over")


def legal_balls() -> Column:
    """Return an aggregate that counts deliveries other than wides and no-balls."""
    return count_if(col("is_illegal_delivery") == 0)


def match_winner() -> Column:
    """Return a staged match's winner, falling back to the super over winner after a tie."""
    return coalesce("winner", "eliminator")


def result_type() -> Column:
    """Return a staged match's result type. The source omits it for a regular win."""
    return coalesce(
        "result_type", when(isnotnull("winner"), "win").otherwise("unknown")
    )


@built_once
def _result_columns() -> Columns:
    winner_played = match_winner().isin(col("team_1"), col("team_2"))
    return (
        "match_id",
        "season",
        "event_stage",
        "match_date",
        "venue",
        "team_1",
        "team_2",
        "toss_winner",
        "toss_decision",
        "winner",
        "eliminator",
        "result_method",
        result_type().alias("result_type"),
        "win_by_runs",
        "win_by_wickets",
        match_winner().alias("match_winner"),
        when(winner_played, match_winner()).alias("winner_side"),
        *LINEAGE,
    )


@built_once
def _delivery_flag_columns() -> Columns:
    def is_boundary(runs: int) -> Column:
        return ((col("batter_runs") == runs) & ~col("is_non_boundary")).cast("int")

    non_bowler_extras = col("byes") + col("leg_byes") + col("penalty_runs")
    return (
        "delivery_id",
        *BALL_POSITION,
        "batting_team",
        "is_super_over",
        "batter",
        "bowler",
        "non_striker",
        "batter_runs",
        "extra_runs",
        "total_runs",
        "wides",
        "no_balls",
        "byes",
        "leg_byes",
        "penalty_runs",
        "player_out",
        "dismissal_kind",
        is_boundary(4).alias("is_four"),
        is_boundary(6).alias("is_six"),
        col("team_wickets").alias("is_wicket"),
        "bowler_wickets",
        (col("total_runs") - non_bowler_extras).alias("bowler_runs_conceded"),
        (col("wides") == 0).cast("int").alias("is_ball_faced"),
        (greatest("wides", "no_balls") > 0).cast("int").alias("is_illegal_delivery"),
        "is_non_boundary",
        *LINEAGE,
    )


@built_once
def _player_aggregates() -> Columns:
    def sum_batting(column: str) -> Column:
        return F.sum(when(col("is_batting"), col(column)).otherwise(0))

    def sum_bowling(value: Column) -> Column:
        return F.sum(when(col("is_batting"), 0).otherwise(value))

    return (
        sum_batting("batter_runs").alias("runs_scored"),
        sum_batting("is_ball_faced").alias("balls_faced"),
        sum_batting("is_four").alias("fours"),
        sum_batting("is_six").alias("sixes"),
        sum_bowling(col("bowler_wickets")).alias("wickets"),
        sum_bowling(col("bowler_runs_conceded")).alias("runs_conceded"),
        sum_bowling(1 - col("is_illegal_delivery")).alias("balls_bowled"),
    )


@built_once
def _match_rate_columns() -> Columns:
    strike_rate = rounded_ratio(100 * col("runs_scored"), col("balls_faced"), 2)
    return (
        coalesce(strike_rate, lit(0.0)).alias("strike_rate"),
        rounded_ratio(col("runs_conceded"), col("wickets"), 2).alias("bowling_average"),
    )
