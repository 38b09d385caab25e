"""Reports for the match page: results, venues, tosses, margins and ball-by-ball detail."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_last,
    isnotnull,
    lit,
    pmod,
    struct,
    try_divide,
)

from wicketlake.models.balls import BALL_POSITION
from wicketlake.models.intermediate import BALLS_PER_OVER, legal_balls
from wicketlake.models.registry import Models
from wicketlake.operators.ranking import leader, top_n
from wicketlake.reports.slicers import (
    ALL,
    Slicers,
    filter_balls,
    match_totals,
    matches_in_view,
    filter_to_selected_matches,
)


def results(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return the results of the selected matches, newest first."""
    return (
        matches_in_view(models, slicers)
        .select(
            "match_key",
            "match_date",
            "season",
            "venue",
            "team_1",
            "team_2",
            col("match_winner").alias("winner"),
            "toss_winner",
            "toss_decision",
            "win_by_runs",
            "win_by_wickets",
        )
        .orderBy(desc_nulls_last("match_date"), "match_key")
    )


def cards(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return the match count, venue count and largest run margin for the selected matches."""
    return matches_in_view(models, slicers).agg(
        count("*").alias("matches"),
        count_distinct("venue").alias("venues"),
        F.max(coalesce("win_by_runs", lit(0))).alias("highest_run_margin"),
    )


def venue_and_toss_counts(
    models: Models, slicers: Slicers = ALL, venues: int = 12
) -> DataFrame:
    """Count matches for each of the most used venues and for each toss decision."""
    selected_matches = matches_in_view(models, slicers)

    def rank_by_match_count(column: str, keep: int | None) -> DataFrame:
        counts = selected_matches.groupBy(col(column).alias("value")).agg(
            count("*").alias("matches")
        )
        ranked = top_n(counts.dropna(), "matches", "value", keep)
        return ranked.select(lit(column).alias("chart"), "position", "value", "matches")

    return rank_by_match_count("venue", venues).union(
        rank_by_match_count("toss_decision", keep=None)
    )


def highest_scoring(
    models: Models, slicers: Slicers = ALL, keep: int = 10
) -> DataFrame:
    """Return the top ``keep`` matches by total runs, joining match details only for those rows."""
    top_matches = top_n(match_totals(models, slicers), "total_runs", "match_id", keep)
    return (
        top_matches.join(models["fact_matches"], "match_id")
        .select(
            "position",
            "match_id",
            "match_date",
            "team_1",
            "team_2",
            "venue",
            "total_runs",
        )
        .orderBy("position")
        .limit(keep)
    )


def toss_shares(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return the count and share of each toss decision per season."""
    return (
        matches_in_view(models, slicers)
        .filter(isnotnull("toss_decision"))
        .groupBy("season", "toss_decision")
        .agg(count("*").alias("matches"))
        .withColumn(
            "share",
            col("matches") / F.sum("matches").over(Window.partitionBy("season")),
        )
    )


def margin_histogram(
    models: Models,
    slicers: Slicers = ALL,
    runs_per_bin: int = 10,
    wickets_per_bin: int = 1,
) -> DataFrame:
    """Count matches by margin type and bin. Null margins are excluded, not treated as 0."""

    def bin_start(margin_column: str, width: int) -> Column:
        return col(margin_column) - pmod(margin_column, lit(width))

    return (
        matches_in_view(models, slicers)
        .select(
            bin_start("win_by_runs", runs_per_bin).alias("runs"),
            bin_start("win_by_wickets", wickets_per_bin).alias("wickets"),
        )
        .unpivot([], ["runs", "wickets"], "margin_type", "bin_start")
        .dropna()
        .groupBy("margin_type", "bin_start")
        .agg(count("*").alias("matches"))
    )


def drill_through(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return every delivery of the selected matches in playing order, including super overs."""
    match_columns = ("match_date", "venue", "team_1", "team_2", "match_winner")
    balls = filter_to_selected_matches(models, "fact_deliveries", slicers)
    return (
        balls.join(
            matches_in_view(models, slicers).select("match_id", *match_columns),
            "match_id",
        )
        .select(
            "match_id",
            *match_columns,
            "innings_number",
            "over_number",
            "ball_number",
            "is_super_over",
            "batting_team",
            "batter",
            "bowler",
            "batter_runs",
            "extra_runs",
            "total_runs",
            "is_wicket",
            "player_out",
            "dismissal_kind",
        )
        .orderBy(*BALL_POSITION)
    )


def scorecards(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Roll up per-batter totals into one summary row per innings, including super overs."""
    innings_keys = ("match_id", "innings_number", "batting_team", "is_super_over")
    aggregates = {
        "runs": F.sum("total_runs"),
        "wickets": F.sum("is_wicket"),
        "extras": F.sum("extra_runs"),
        "fours": F.sum("is_four"),
        "sixes": F.sum("is_six"),
        "legal_balls": legal_balls(),
    }
    batter_totals = (
        filter_to_selected_matches(models, "fact_deliveries", slicers)
        .groupBy(*innings_keys, "batter")
        .agg(
            F.sum("batter_runs").alias("score"),
            *(expr.alias(name) for name, expr in aggregates.items()),
        )
    )
    return (
        batter_totals.groupBy(*innings_keys)
        .agg(
            *(F.sum(name).alias(name) for name in aggregates),
            leader("batter", "score").alias("top_scorer"),
            F.max("score").alias("top_score"),
        )
        .select(*innings_keys, *aggregates, _run_rate(), "top_scorer", "top_score")
    )


def partnerships(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return the runs (including extras), legal balls and wicket number of each partnership.

    ``is_unbroken`` is true if the partnership lost no wicket and faced the last ball of the
    innings. It is false for a partnership ended by a retirement.
    """
    innings_keys = ("match_id", "innings_number")
    running_window = Window.partitionBy(*innings_keys).orderBy(
        "over_number", "ball_number"
    )
    # Balls with the same position are window peers, so exclude them all from the prior wickets.
    peer_window = running_window.rangeBetween(Window.currentRow, Window.currentRow)
    prior_wickets = F.sum("is_wicket").over(running_window) - F.sum("is_wicket").over(
        peer_window
    )
    position = struct("over_number", "ball_number")
    pair = array_sort(array("batter", "non_striker"))
    return (
        filter_balls(models, slicers)
        .withColumns(
            {"for_wicket": prior_wickets + 1, "batter_1": pair[0], "batter_2": pair[1]}
        )
        .withColumn(
            "is_last",
            position == F.max(position).over(Window.partitionBy(*innings_keys)),
        )
        .groupBy(*innings_keys, "batting_team", "for_wicket", "batter_1", "batter_2")
        .agg(
            F.sum("total_runs").alias("runs"),
            legal_balls().alias("legal_balls"),
            ((F.sum("is_wicket") == 0) & bool_or("is_last")).alias("is_unbroken"),
        )
    )


def over_run_rates(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return runs, wickets, boundaries and run rate by batting team and over number."""
    return (
        filter_balls(models, slicers)
        .groupBy("batting_team", "over_number")
        .agg(
            count_distinct("match_id", "innings_number").alias("innings"),
            F.sum("total_runs").alias("runs"),
            F.sum("is_wicket").alias("wickets"),
            F.sum(col("is_four") + col("is_six")).alias("boundaries"),
            legal_balls().alias("legal_balls"),
        )
        .select("*", _run_rate())
    )


def _run_rate() -> Column:
    return try_divide(BALLS_PER_OVER * col("runs"), "legal_balls").alias("run_rate")
