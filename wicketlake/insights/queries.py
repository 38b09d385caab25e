"""Rating, estimation and forecasting jobs that run against a folder of input tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wicketlake.insights import estimates, forecasts, identity, ratings, styles
from wicketlake.models.from_raw import ball_models, match_models, total_models
from wicketlake.sources.tables import read_table


def team_strength_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate each team's strength from its head-to-head results."""
    return ratings.fit_team_strengths(match_models(spark, data_dir)["fact_matches"])


def player_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each player name to a person, across spelling variants and reissued ids."""
    return identity.people(
        identity.registry_links(read_table(spark, data_dir, "raw_matches"))
    )


def approx_season_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of batters, bowlers and pairings, per season and overall."""
    return estimates.estimate_season_distinct_counts(ball_models(spark, data_dir))


def approx_score_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of match totals as a scoring benchmark for each season."""
    return estimates.estimate_score_percentiles(total_models(spark, data_dir))


def chase_win_probability(
    spark: SparkSession, data_dir: str, train_before: date = forecasts.TRAIN_BEFORE
) -> DataFrame:
    """Predict the chasing team's win probability before each over."""
    return forecasts.predict_chase_win_probability(
        ball_models(spark, data_dir), train_before
    )


def first_innings_projection(
    spark: SparkSession, data_dir: str, train_before: date = forecasts.TRAIN_BEFORE
) -> DataFrame:
    """Predict the final first-innings total from the score after ten overs."""
    return forecasts.predict_first_innings_totals(
        ball_models(spark, data_dir), train_before
    )


def player_style_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster players into four playing styles."""
    return styles.cluster_playing_styles(
        ball_models(spark, data_dir)["fact_player_performance"]
    )
