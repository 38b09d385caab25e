"""Reports for the season page: trends, champions and leading players."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    lit,
)

from wicketlake.functions.payload import parse_rounded_integer
from wicketlake.functions.ratios import ratio_or_zero
from wicketlake.models.registry import Models
from wicketlake.operators.combine import merge_on_keys
from wicketlake.operators.ranking import leader
from wicketlake.reports.slicers import (
    ALL,
    Slicers,
    matches_in_view,
    matches_with_totals,
    filter_performances,
)

# Placeholder labels for cards with no value.
NOT_AVAILABLE = "Not available"
NO_SEASON_CHOSEN = "Select one season"


def trends(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return match, run and wicket totals per season, sorted numerically by season."""
    return (
        matches_with_totals(models, slicers)
        .groupBy("season")
        .agg(
            count("*").alias("matches"),
            F.sum("total_runs").alias("runs"),
            F.sum("total_wickets").alias("wickets"),
        )
        .orderBy(
            parse_rounded_integer(col("season")).asc_nulls_last(),
            asc_nulls_last("season"),
        )
    )


def champions(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return each season's champion. Slicers filter the seasons but never change the champion."""
    return (
        models["fact_season_results"]
        .join(matches_in_view(models, slicers).select("season").distinct(), "season")
        .select(
            "season",
            "champion",
            "final_match_id",
            _format_label("champion").alias("champion_label"),
        )
        .orderBy(desc("season"))
    )


def performers(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return runs and wickets per player.

    If a team is selected, it must have the player on its roster and have played in the match.
    """
    performances = filter_performances(models, slicers, in_selected_matches=True)
    return performances.groupBy("player_name").agg(*_runs_and_wickets())


def headlines(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return the KPI card values: champion, top run scorer and top wicket taker.

    The champion is shown only when a single season is selected.
    """
    leaders = performers(models, slicers).agg(
        _format_label(leader("player_name", "runs")).alias("top_run_scorer"),
        _format_label(leader("player_name", "wickets")).alias("top_wicket_taker"),
    )
    if slicers.season is None:
        return leaders.select(lit(NO_SEASON_CHOSEN).alias("champion"), "*")
    champion = champions(models, slicers).agg(
        _format_label(F.max("champion")).alias("champion")
    )
    return merge_on_keys([champion, leaders])


def cards(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return one summary row per season with scoring measures and leading players."""
    scoring_measures = (
        matches_with_totals(models, slicers)
        .groupBy("season")
        .agg(
            count("*").alias("matches"),
            ratio_or_zero(F.sum("total_runs"), count("*")).alias("runs_per_match"),
            F.max("total_runs").alias("highest_match_total"),
        )
    )
    leaders = (
        filter_performances(models, slicers)
        .join(matches_in_view(models, slicers).select("match_id", "season"), "match_id")
        .groupBy("season", "player_name")
        .agg(*_runs_and_wickets())
        .groupBy("season")
        .agg(
            leader("player_name", "runs").alias("leading_batter"),
            F.max("runs").alias("leading_runs"),
            leader("player_name", "wickets").alias("leading_bowler"),
            F.max("wickets").alias("leading_wickets"),
        )
    )
    return merge_on_keys([scoring_measures, leaders], ["season"]).filter(
        isnotnull("season")
    )


def _runs_and_wickets() -> list[Column]:
    return [F.sum("runs_scored").alias("runs"), F.sum("wickets").alias("wickets")]


def _format_label(value: Column | str) -> Column:
    return coalesce(value, lit(NOT_AVAILABLE))
