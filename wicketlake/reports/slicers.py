"""Report slicers and the row filters they apply.

A slicer's meaning depends on the grain. At match grain, ``team`` selects the team's matches and
``player`` selects matches with the player on a roster, so opponents are included. At performance
grain, ``team`` selects performances for that team and ``player`` selects the player's own.
"""

import operator
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from wicketlake.functions.payload import parse_rounded_integer
from wicketlake.models.intermediate import regular_balls
from wicketlake.models.marts import explode_match_teams
from wicketlake.models.registry import Models


@dataclass(frozen=True)
class Slicers:
    """Report filters. ``None`` disables a filter; strings match exactly and nulls never match."""

    season: str | None = None
    first_season: int | None = None
    last_season: int | None = None
    team: str | None = None
    opponent: str | None = None
    player: str | None = None
    venue: str | None = None
    winner: str | None = None
    toss_decision: str | None = None
    result_type: str | None = None

    def season_condition(self) -> Column:
        """Build the season predicate. Ranges exclude non-numeric labels such as 2019/20."""
        condition = all_equal(season=self.season)
        if self.first_season is not None:
            condition &= parse_rounded_integer(col("season")) >= self.first_season
        if self.last_season is not None:
            condition &= parse_rounded_integer(col("season")) <= self.last_season
        return condition


ALL = Slicers()


def all_equal(**filters: str | None) -> Column:
    """Build a predicate that each named column equals its given value, skipping ``None`` values."""
    conditions = (
        col(name) == value for name, value in filters.items() if value is not None
    )
    return reduce(operator.and_, conditions, lit(True))


def matches_in_view(models: Models, slicers: Slicers) -> DataFrame:
    """Filter the match fact table by the slicers."""
    matches = models["fact_matches"]
    if slicers == ALL:
        return matches
    is_home = all_equal(team_1=slicers.team, team_2=slicers.opponent)
    is_away = all_equal(team_2=slicers.team, team_1=slicers.opponent)
    match_condition = all_equal(
        venue=slicers.venue,
        match_winner=slicers.winner,
        toss_decision=slicers.toss_decision,
        result_type=slicers.result_type,
    )
    matches = matches.filter(
        slicers.season_condition() & (is_home | is_away) & match_condition
    )
    if slicers.player is None:
        return matches
    roster = models["bridge_player_match_team"].filter(
        col("player_name") == slicers.player
    )
    return matches.join(roster, "match_id", "left_semi")


def filter_to_selected_matches(
    models: Models, model_name: str, slicers: Slicers
) -> DataFrame:
    """Return the model's rows that belong to the selected matches."""
    if slicers == ALL:
        return models[model_name]
    return models.of_matches(model_name, matches_in_view(models, slicers))


def filter_match_teams(models: Models, slicers: Slicers) -> DataFrame:
    """Explode the selected matches into one row per team, avoiding a join to the bridge table."""
    return explode_match_teams(matches_in_view(models, slicers))


def filter_balls(models: Models, slicers: Slicers) -> DataFrame:
    """Return both teams' deliveries in the selected matches, excluding super overs."""
    return regular_balls(filter_to_selected_matches(models, "fact_deliveries", slicers))


def filter_roster_entries(models: Models, slicers: Slicers) -> DataFrame:
    """Filter the roster bridge table by the slicers."""
    roster = models["bridge_player_match_team"]
    match_slicers = _match_level_slicers(slicers)
    if match_slicers != ALL:
        roster = roster.join(
            matches_in_view(models, match_slicers), "match_id", "left_semi"
        )
    return roster.filter(all_equal(team_name=slicers.team, player_name=slicers.player))


def filter_performances(
    models: Models,
    slicers: Slicers,
    picked_only: bool = False,
    in_selected_matches: bool = False,
) -> DataFrame:
    """Filter the player performance fact table by the slicers.

    ``picked_only`` excludes players who are not on a roster for the match. ``in_selected_matches``
    also applies the team and player slicers at match grain.
    """
    fact_name = "fact_player_performance"
    join_keys = ["match_id", "player_name"]
    match_slicers = slicers if in_selected_matches else _match_level_slicers(slicers)
    if slicers.team is not None and match_slicers == ALL:
        performances = models.of_matches(
            fact_name, filter_roster_entries(models, slicers)
        )
    else:
        performances = filter_to_selected_matches(models, fact_name, match_slicers)
    if picked_only or slicers.team is not None:
        roster = filter_roster_entries(models, Slicers(team=slicers.team))
        performances = performances.join(roster, join_keys, "left_semi")
    return performances.filter(all_equal(player_name=slicers.player))


def match_totals(models: Models, slicers: Slicers) -> DataFrame:
    """Return run, wicket and delivery totals for each selected match that has deliveries."""
    return filter_to_selected_matches(models, "match_totals", slicers)


def matches_with_totals(models: Models, slicers: Slicers) -> DataFrame:
    """Left join the selected matches to their totals, which are null if no ball was bowled."""
    return matches_in_view(models, slicers).join(
        match_totals(models, slicers), "match_id", "left"
    )


def _match_level_slicers(slicers: Slicers) -> Slicers:
    return replace(slicers, team=None, player=None)
