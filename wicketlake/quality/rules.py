"""Business rule checks that span multiple columns or models."""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, isnull, lit, when

from wicketlake.models.balls import BALL_POSITION
from wicketlake.models.intermediate import legal_balls, regular_balls
from wicketlake.models.registry import Models
from wicketlake.operators.combine import union_by_name
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.storage.scratch import materialize


def team_values(models: Models) -> DataFrame:
    """Return matches that do not have two distinct teams."""
    has_distinct_teams = coalesce(col("team_1") != col("team_2"), lit(False))
    return (
        models["stg_matches"]
        .filter(~has_distinct_teams)
        .select("match_id", "team_1", "team_2")
    )


def outcome_integrity(models: Models) -> DataFrame:
    """Return matches with inconsistent result, winner, margin or toss fields."""
    team_columns = ("toss_winner", "winner", "eliminator")
    is_win = col("result_type") == "win"
    has_winner = isnotnull("winner")
    has_run_margin = isnotnull("win_by_runs")
    has_wicket_margin = isnotnull("win_by_wickets")
    failure_conditions = [
        is_win & ~has_winner,
        is_win & ~has_run_margin & ~has_wicket_margin,
        has_run_margin & has_wicket_margin,
        (col("result_type") == "tie") & has_winner,
        *(~col(column).isin(col("team_1"), col("team_2")) for column in team_columns),
    ]
    outcome_columns = ("result_type", "win_by_runs", "win_by_wickets")
    return (
        models["int_match_results"]
        .filter(reduce(operator.or_, failure_conditions))
        .select("match_id", "team_1", "team_2", *team_columns, *outcome_columns)
    )


def participation(models: Models) -> DataFrame:
    """Return participant and winner mismatches across matches, teams, rosters and performances."""
    match_teams = models["bridge_match_team"]
    rosters = models["bridge_player_match_team"]
    team_counts = match_teams.groupBy("match_id").agg(
        count("*").alias("sides"), F.sum("is_win").alias("winners")
    )
    expected_winners = isnotnull("match_winner").cast("bigint")
    is_valid = col("sides").eqNullSafe(2) & col("winners").eqNullSafe(expected_winners)
    matches = models["fact_matches"].join(team_counts, "match_id", "left")
    unmatched_rosters = rosters.join(
        match_teams, ["match_id", "team_name"], "left_anti"
    )
    unrostered_players = models["fact_player_performance"].join(
        rosters, ["match_id", "player_name"], "left_anti"
    )
    failures_by_rule = {
        "sides": matches.filter(~is_valid).select("match_id"),
        "roster_team": unmatched_rosters.select("match_id", "player_name", "team_name"),
        "not_rostered": unrostered_players.select("match_id", "player_name"),
    }
    return union_by_name(
        df.withColumn("rule", lit(rule)) for rule, df in failures_by_rule.items()
    ).select("match_id", "rule", "player_name", "team_name")


def reconcile_performances(deliveries: DataFrame, performances: DataFrame) -> DataFrame:
    """Compare five per-match totals between deliveries (expected) and performances (actual)."""
    metrics = {
        "runs": (F.sum("batter_runs"), "runs_scored"),
        "balls_faced": (F.sum("is_ball_faced"), "balls_faced"),
        "wickets": (F.sum("bowler_wickets"), "wickets"),
        "conceded": (F.sum("bowler_runs_conceded"), "runs_conceded"),
        "balls_bowled": (legal_balls(), "balls_bowled"),
    }
    expected = (
        regular_balls(deliveries)
        .groupBy("match_id")
        .agg(
            *(
                agg_expr.alias(f"expected_{name}")
                for name, (agg_expr, _) in metrics.items()
            )
        )
    )
    actual = performances.groupBy("match_id").agg(
        *(
            F.sum(column).alias(f"actual_{name}")
            for name, (_, column) in metrics.items()
        )
    )
    equality_checks = (
        col(f"expected_{name}") == col(f"actual_{name}") for name in metrics
    )
    return expected.join(actual, "match_id", "full").withColumn(
        "is_reconciled", coalesce(reduce(operator.and_, equality_checks), lit(False))
    )


def unreconciled_performances(models: Models) -> DataFrame:
    """Return matches whose performance totals do not reconcile with their delivery totals."""
    totals = reconcile_performances(
        models["fact_deliveries"], models["fact_player_performance"]
    )
    return totals.filter(~col("is_reconciled"))


def find_feed_mismatches(models: Models) -> DataFrame:
    """Return deliveries that differ between the live feed and documents, for matches in the feed."""
    feed_runs = models["feed_balls"].select(
        *BALL_POSITION, col("total_runs").alias("feed_runs")
    )
    feed = materialize(feed_runs, "feed-balls")
    document_runs = (
        models.of_matches("stg_deliveries", feed)
        .groupBy(*BALL_POSITION)
        .agg(F.sum("total_runs").alias("document_runs"))
    )
    # Every record ID becomes a staged match regardless of its payload, so skip reading payloads.
    known_matches = (
        models["raw_matches"]
        .select(col("record_id").alias("match_id"), lit(True).alias("is_known"))
        .distinct()
    )
    mismatch_type = (
        when(isnull("is_known"), "unknown_match")
        .when(isnull("document_runs"), "only_in_feed")
        .when(isnull("feed_runs"), "only_in_document")
        .otherwise("runs_differ")
    )
    mismatches = feed.join(document_runs, list(BALL_POSITION), "full").filter(
        ~col("feed_runs").eqNullSafe(col("document_runs"))
    )
    return left_join_lookup(mismatches, known_matches, ["match_id"]).select(
        *BALL_POSITION, mismatch_type.alias("problem"), "feed_runs", "document_runs"
    )
