"""Standalone jobs that each build one model from a directory of input tables.

Mart jobs also overwrite their table in the ``into`` warehouse (a temporary one by default) and
return the stored table. ``wicketlake.plans.build`` builds all models together.
"""

from pyspark.sql import DataFrame, SparkSession

from wicketlake.models import team_names
from wicketlake.models.from_raw import ball_models, match_models
from wicketlake.models.registry import Models, store
from wicketlake.storage.warehouse import Warehouse


def current_match_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest revision of each match, applying corrections and deduplicating reloads."""
    return ball_models(spark, data_dir)["current_documents"].drop("info")


def standardize_team_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each team name variant in the match documents to its standardized name."""
    models = match_models(spark, data_dir)
    return team_names.spellings(models["raw_matches"], models["team_renames"])


def stg_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, typed row per match."""
    return match_models(spark, data_dir)["stg_matches"]


def stg_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned, typed row per delivery in the current match documents."""
    return ball_models(spark, data_dir)["stg_deliveries"]


def dismissal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dismissal with its fielders and its team and bowler wicket flags."""
    return ball_models(spark, data_dir)["stg_dismissals"]


def stg_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per player name, preferring the player feed over rosters."""
    return match_models(spark, data_dir)["stg_players"]


def stg_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the team feed with missing IDs filled in and names standardized."""
    return match_models(spark, data_dir)["stg_teams"]


def current_feed_balls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each delivery in the live feed."""
    return match_models(spark, data_dir)["feed_balls"]


def int_match_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each match with its result type and overall winner."""
    return match_models(spark, data_dir)["int_match_results"]


def int_match_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery with its boundary, wicket and legality flags."""
    return ball_models(spark, data_dir)["int_match_deliveries"]


def int_player_match_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return batting and bowling totals per player and match."""
    return ball_models(spark, data_dir)["int_player_match_performance"]


def dim_match(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the match dimension, with foreign keys to season, venue and both teams."""
    return _write_mart(match_models(spark, data_dir), "dim_match", into)


def dim_player(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the player dimension from the player feed and all rosters."""
    return _write_mart(match_models(spark, data_dir), "dim_player", into)


def dim_season(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the season dimension."""
    return _write_mart(match_models(spark, data_dir), "dim_season", into)


def dim_team(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the team dimension from the team feed and the teams that appear in matches."""
    return _write_mart(match_models(spark, data_dir), "dim_team", into)


def dim_venue(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the venue dimension."""
    return _write_mart(match_models(spark, data_dir), "dim_venue", into)


def fact_matches(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the match fact table: outcome, toss and winning margins."""
    return _write_mart(match_models(spark, data_dir), "fact_matches", into)


def fact_deliveries(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the delivery fact table, including super overs."""
    return _write_mart(ball_models(spark, data_dir), "fact_deliveries", into)


def fact_player_performance(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the performance fact table: one row per player and match, excluding super overs."""
    return _write_mart(ball_models(spark, data_dir), "fact_player_performance", into)


def fact_season_results(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the season fact table. ``champion`` requires exactly one final, with a winner."""
    return _write_mart(match_models(spark, data_dir), "fact_season_results", into)


def bridge_match_team(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the match-team bridge table: one row for each team in each match."""
    return _write_mart(match_models(spark, data_dir), "bridge_match_team", into)


def bridge_player_match_team(
    spark: SparkSession, data_dir: str, into: Warehouse | None = None
) -> DataFrame:
    """Build the roster bridge table, which links players to their team in each match."""
    return _write_mart(match_models(spark, data_dir), "bridge_player_match_team", into)


def _write_mart(models: Models, mart_name: str, into: Warehouse | None) -> DataFrame:
    df = models[mart_name]
    return store(into or Warehouse.temporary(df.sparkSession), mart_name, df)
