"""Opponent-adjusted team ratings for comparing clubs across divisions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from wicketlake.models.marts import explode_match_teams
from wicketlake.operators.bradley_terry import strengths
from wicketlake.storage.scratch import materialize


def fit_team_strengths(
    fact_matches: DataFrame, prior_games: float = 5, tolerance: float = 0.0008
) -> DataFrame:
    """Fit a Bradley-Terry model and return each team's match count, wins and strength.

    A team of strength ``a`` beats one of strength ``b`` with probability ``a / (a + b)``. Only
    matches between two distinct teams and won by one of them are included.
    """
    teams = col("team_1"), col("team_2")
    decided_matches = fact_matches.filter(
        (teams[0] != teams[1]) & col("match_winner").isin(*teams)
    )
    head_to_head = materialize(
        explode_match_teams(decided_matches)
        .groupBy(col("team_name").alias("team"), "opponent")
        .agg(F.sum("is_win").alias("wins"), F.sum(1 - col("is_win")).alias("losses")),
        "pairs",
    )
    team_totals = head_to_head.groupBy("team").agg(
        F.sum(col("wins") + col("losses")).alias("matches"), F.sum("wins").alias("wins")
    )
    if head_to_head.isEmpty():
        ratings = team_totals.withColumn("strength", lit(1.0))
    else:
        ratings = team_totals.join(
            strengths(head_to_head, prior_games, tolerance), "team"
        )
    return ratings.withColumnRenamed("team", "team_name")
