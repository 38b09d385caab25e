"""Shared report measures that support any grouping and any combination of slicers."""

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    when,
)

from wicketlake.functions.ratios import ratio_or_zero
from wicketlake.models.intermediate import ball_aggregates
from wicketlake.models.marts import explode_match_teams
from wicketlake.models.registry import Models
from wicketlake.operators.combine import merge_on_keys
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.operators.ranking import joint_leaders
from wicketlake.reports.players import player_rates, player_aggregates
from wicketlake.reports.slicers import (
    ALL,
    Slicers,
    all_equal,
    filter_balls,
    matches_in_view,
    matches_with_totals,
    filter_performances,
)

HIGH_SCORE = 350

MATCH_FIELDS = (
    "season",
    "venue",
    "match_date",
    "match_id",
    "match_winner",
    "toss_decision",
    "result_type",
)
SIDE_FIELDS = ("team_name", "opponent")
FIELDS = (*MATCH_FIELDS, *SIDE_FIELDS, "player_name")

_DIMENSION_FIELDS = {
    "total_seasons": "season",
    "total_teams": "team_name",
    "total_players": "player_name",
}


def executive(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return overall totals and leading players (including ties) for the selected matches.

    Season, player and team counts come from the dimension tables, each filtered only by its own
    slicer.
    """
    count_sources = {
        "total_matches": matches_in_view(models, slicers)
    } | _filter_dimensions(models, slicers)
    return merge_on_keys(
        [
            *(df.agg(count("*").alias(name)) for name, df in count_sources.items()),
            filter_balls(models, slicers).agg(*ball_aggregates()).drop("deliveries"),
            _leading_players(
                filter_performances(models, slicers, picked_only=True), by=[]
            ),
        ]
    )


def measures_by_season(
    models: Models, slicers: Slicers = ALL, high_score: int = HIGH_SCORE
) -> DataFrame:
    """Compute win margins, toss advantage and scoring measures for each season."""
    runs_per_delivery = ratio_or_zero(F.sum("total_runs"), F.sum("deliveries"))
    return (
        matches_with_totals(models, slicers)
        .groupBy("season")
        .agg(
            *_outcome_measures(),
            runs_per_delivery.alias("runs_per_delivery"),
            _high_scoring_matches(high_score),
        )
    )


def compute_measures(
    models: Models,
    by: Sequence[str] = (),
    slicers: Slicers = ALL,
    high_score: int = HIGH_SCORE,
) -> DataFrame:
    """Compute all measures for each ``by`` group that contains at least one selected match.

    * Match measures count each match once per group, even if several of its teams or players
      belong to that group.
    * When grouping or filtering by team or opponent, runs and wickets come from the team's batting
      innings, and player measures cover the players on its roster.
    * When grouping or filtering by player, only matches with that player on the roster are
      included, and team measures describe the teams they played for. Leading players are still
      ranked across all players.
    * ``total_seasons``, ``total_teams`` and ``total_players`` count dimension rows, filtered only
      by that dimension's field and slicer. The ``..._in_view`` counts use the full filter context.
    """
    if unknown := sorted(set(by) - set(FIELDS)):
        raise ValueError(f"Cannot group by {unknown}; choose from {list(FIELDS)}")
    context = _FilterContext(models, list(by), slicers)
    measure_dfs = [
        context.match_measures(high_score),
        context.team_measures(),
        context.ball_measures(),
        context.player_measures(),
    ]
    leader_keys = [field for field in by if field != "player_name"]
    leaders = _leading_players(
        context.performances.dropna(subset=["runs_scored"]), leader_keys
    )
    if "player_name" in by:
        base_measures = left_join_lookup(
            merge_on_keys(measure_dfs, by), leaders, leader_keys
        )
    else:
        base_measures = merge_on_keys([*measure_dfs, leaders], by)
    derived_measures = {
        "runs_per_match": ratio_or_zero(col("total_runs"), col("total_matches")),
        "runs_per_delivery": ratio_or_zero(col("total_runs"), col("deliveries")),
        "team_win_fraction": ratio_or_zero(col("team_wins"), col("team_matches")),
        "head_to_head_wins": col("team_wins"),
    }
    return (
        base_measures.dropna(subset="total_matches")
        .fillna(0, ["team_matches", "teams_in_view", "players_in_view"])
        .withColumns(derived_measures | player_rates() | context.dimension_counts())
        .withColumnRenamed("wickets", "wickets_taken")
        .drop("deliveries")
    )


class _FilterContext:
    """The filtered match, team and roster rows, each with its grouping columns."""

    def __init__(self, models: Models, by: list[str], slicers: Slicers):
        self.models = models
        self.by = by
        self.slicers = slicers
        has_side_filter = slicers.team is not None or slicers.opponent is not None
        per_side = has_side_filter or any(field in by for field in SIDE_FIELDS)
        per_player = slicers.player is not None or "player_name" in by

        side_keys = ["match_id", "team_name"]
        matches = matches_with_totals(models, slicers)
        sides = explode_match_teams(matches).filter(
            all_equal(team_name=slicers.team, opponent=slicers.opponent)
        )
        rosters = (
            models["bridge_player_match_team"]
            .filter(all_equal(player_name=slicers.player))
            .select(*side_keys, "player_name")
        )
        self.grain, base_df = (
            (side_keys, sides) if per_side else (["match_id"], matches)
        )
        self.picks = rosters.join(base_df, self.grain)
        self.sides = sides.join(rosters, side_keys) if per_player else sides
        self.members = self.picks if per_player else base_df
        # Deliveries already include the batting team, so the team and roster rows are only needed
        # when grouping or filtering by opponent or player.
        needs_sides = per_player or slicers.opponent is not None or "opponent" in by
        self.ball_context = (
            (self.members, self.grain) if needs_sides else (matches, ["match_id"])
        )

    @cached_property
    def performances(self) -> DataFrame:
        """Each rostered player's totals per match and group; null if they did not bat or bowl."""
        join_keys = ["match_id", "player_name"]
        return self._distinct(self.picks, *join_keys).join(
            self.models["fact_player_performance"], join_keys, "left"
        )

    def match_measures(self, high_score: int) -> DataFrame:
        outcome_columns = (
            "toss_winner",
            "match_winner",
            "win_by_runs",
            "win_by_wickets",
            "total_runs",
        )
        matches = self._distinct(self.members, "match_id", "season", *outcome_columns)
        return matches.groupBy(self.by).agg(
            *_outcome_measures(),
            _high_scoring_matches(high_score),
            count_distinct("season").alias("seasons_in_view"),
        )

    def team_measures(self) -> DataFrame:
        return self.sides.groupBy(self.by).agg(
            F.sum("is_win").alias("team_wins"),
            count_distinct("match_id").alias("team_matches"),
            count_distinct("team_name").alias("teams_in_view"),
        )

    def ball_measures(self) -> DataFrame:
        totals = (
            filter_balls(self.models, self.slicers)
            .withColumnRenamed("batting_team", "team_name")
            .filter(all_equal(team_name=self.slicers.team))
            .groupBy(self.grain)
            .agg(*ball_aggregates())
        )
        sums = (
            F.sum(name).alias(name) for name in totals.columns if name not in self.grain
        )
        context_df, keys = self.ball_context
        fields = [field for field in self.by if field not in self.grain]
        return (
            totals.join(context_df.select(*keys, *fields).distinct(), keys)
            .groupBy(self.by)
            .agg(*sums)
        )

    def player_measures(self) -> DataFrame:
        return self.performances.groupBy(self.by).agg(
            count_distinct("player_name").alias("players_in_view"), *player_aggregates()
        )

    def dimension_counts(self) -> dict[str, Column]:
        dimensions = _filter_dimensions(self.models, self.slicers)

        def count_dimension(measure: str, field: str) -> Column:
            if field in self.by:
                return isnotnull(field).cast("bigint")
            return dimensions[measure].agg(count("*")).scalar()

        return {
            measure: count_dimension(measure, field)
            for measure, field in _DIMENSION_FIELDS.items()
        }

    def _distinct(self, df: DataFrame, *columns: str) -> DataFrame:
        return df.select(*dict.fromkeys([*self.by, *columns])).distinct()


def _filter_dimensions(models: Models, slicers: Slicers) -> dict[str, DataFrame]:
    return {
        "total_seasons": models["dim_season"].filter(slicers.season_condition()),
        "total_players": models["dim_player"].filter(
            all_equal(player_name=slicers.player)
        ),
        "total_teams": models["dim_team"].filter(all_equal(team_name=slicers.team)),
    }


def _outcome_measures() -> list[Column]:
    """Return aggregate expressions for match outcomes. They expect one row per match."""
    match_count = count("*")
    toss_wins = count_if(col("toss_winner") == col("match_winner"))
    return [
        match_count.alias("total_matches"),
        avg("win_by_runs").alias("average_win_by_runs"),
        avg("win_by_wickets").alias("average_win_by_wickets"),
        toss_wins.alias("toss_wins_by_winner"),
        ratio_or_zero(toss_wins, match_count).alias("toss_advantage"),
    ]


def _high_scoring_matches(high_score: int) -> Column:
    return count_if(col("total_runs") >= high_score).alias("high_scoring_matches")


def _leading_players(performances: DataFrame, by: list[str]) -> DataFrame:
    awards = {"highest_run_scorer": "runs_scored", "highest_wicket_taker": "wickets"}
    player_keys = list(dict.fromkeys([*by, "player_name"]))
    scores = (
        performances.groupBy(player_keys)
        .agg(*(F.sum(column).alias(award) for award, column in awards.items()))
        .unpivot(player_keys, list(awards), "award", "score")
    )
    leaders = joint_leaders(scores, "score", "player_name", within=[*by, "award"])
    return leaders.groupBy(by).agg(
        *(
            F.max(when(col("award") == award, col("leaders"))).alias(award)
            for award in awards
        )
    )
