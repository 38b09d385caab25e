"""Team page reports: standings, head-to-head records and team cards."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    greatest,
    isnotnull,
    isnull,
    lit,
    lower,
    struct,
    try_divide,
    when,
)

from wicketlake.functions.ratios import rounded_ratio
from wicketlake.models.intermediate import (
    BALLS_PER_OVER,
    OVERS_PER_INNINGS,
    WICKETS_PER_INNINGS,
    legal_balls,
)
from wicketlake.models.registry import Models
from wicketlake.operators.combine import merge_on_keys
from wicketlake.operators.lookup import left_join_lookup
from wicketlake.operators.ranking import top_n
from wicketlake.reports.slicers import (
    ALL,
    Slicers,
    filter_balls,
    matches_in_view,
    filter_match_teams,
)

KNOCKOUT_STAGES = "final|qualifier|eliminator|play.?off|knock.?out"
SHARED_RESULTS = ("tie", "draw", "no result")


def match_and_win_counts() -> list[Column]:
    """Return ``matches`` (including undecided) and ``wins`` aggregates for match-team rows."""
    return [count_distinct("match_id").alias("matches"), F.sum("is_win").alias("wins")]


def standings(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return standings for all teams in the selected matches, sorted by wins descending."""
    records = (
        filter_match_teams(models, slicers)
        .groupBy("team_name")
        .agg(*match_and_win_counts())
    )
    return records.select(
        "team_name",
        col("matches").alias("matches_played"),
        "wins",
        rounded_ratio(100 * col("wins"), col("matches"), 1).alias("win_percentage"),
    ).orderBy(desc("wins"), "team_name")


def top_teams(models: Models, slicers: Slicers = ALL, keep: int = 5) -> DataFrame:
    """Return the top ``keep`` teams by wins, breaking ties by team name ascending."""
    team_standings = standings(models, slicers).filter(isnotnull("team_name"))
    return top_n(team_standings, "wins", "team_name", keep).select(
        "position", "team_name", "wins"
    )


def wins_by_season(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Count matches and wins for each team in each season it played."""
    return (
        filter_match_teams(models, slicers)
        .groupBy("season", "team_name")
        .agg(*match_and_win_counts())
    )


def head_to_head(models: Models, slicers: Slicers) -> DataFrame:
    """Count matches and wins per opponent for ``slicers.team``, or for all teams if it is unset."""
    match_teams = filter_match_teams(models, slicers)
    if slicers.team is not None:
        match_teams = match_teams.filter(col("team_name") == slicers.team)
    return (
        match_teams.groupBy("opponent")
        .agg(count("*").alias("matches"), F.sum("is_win").alias("team_wins"))
        .orderBy(desc("team_wins"), "opponent")
    )


def head_to_head_matrix(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Return a sparse matrix with one row per ordered pair of teams that played each other."""
    return (
        filter_match_teams(models, slicers)
        .dropna(subset=["team_name", "opponent"])
        .groupBy("team_name", "opponent")
        .agg(*match_and_win_counts())
        .withColumn("win_fraction", col("wins") / col("matches"))
    )


def home_away_records(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Aggregate results by home and away team, joining the team dimension once per role."""
    records = (
        matches_in_view(models, slicers)
        .dropna(subset=["team_1", "team_2"])
        .groupBy(col("team_1").alias("home_team"), col("team_2").alias("away_team"))
        .agg(
            count("*").alias("matches"),
            count_if(col("match_winner") == col("team_1")).alias("home_wins"),
            count_if(col("match_winner") == col("team_2")).alias("away_wins"),
            count_if(isnull("match_winner")).alias("undecided"),
        )
    )
    for role in ("home", "away"):
        team_lookup = models["dim_team"].select(
            col("team_name").alias(f"{role}_team"),
            col("short_name").alias(f"{role}_short_name"),
        )
        records = left_join_lookup(records, team_lookup, [f"{role}_team"])
    return records.select(
        "home_team",
        "away_team",
        "home_short_name",
        "away_short_name",
        "matches",
        "home_wins",
        "away_wins",
        "undecided",
    )


def team_cards(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Summarize each team's matches, wins, losses, runs and latest season."""
    is_loss = col("match_winner") != col("team_name")
    has_date_and_season = isnotnull("match_date") & isnotnull("season")
    records = (
        filter_match_teams(models, slicers)
        .filter(isnotnull("team_name"))
        .groupBy("team_name")
        .agg(
            *match_and_win_counts(),
            count_distinct(when(is_loss, col("match_id"))).alias("losses"),
            F.max(when(has_date_and_season, struct("match_date", "season"))).alias(
                "latest"
            ),
        )
    )
    team_runs = (
        filter_balls(models, slicers)
        .groupBy(col("batting_team").alias("team_name"))
        .agg(F.sum("total_runs").alias("runs"))
    )
    runs = coalesce("runs", lit(0))
    return records.join(team_runs, "team_name", "left").select(
        "team_name",
        col("matches").alias("team_matches"),
        col("wins").alias("team_wins"),
        "losses",
        (col("wins") / col("matches")).alias("win_fraction"),
        runs.alias("runs"),
        (runs / col("matches")).alias("runs_per_match"),
        col("latest.season").alias("latest_season"),
    )


def league_tables(models: Models, slicers: Slicers = ALL) -> DataFrame:
    """Build each season's league table, sorted by points and then net run rate.

    Knockout matches are excluded. A win earns two points. A match with no winner earns one point
    if it is recorded as a tie, a draw or no result, and none if the winner is just missing.

    Net run rate is runs scored per over faced minus runs conceded per over bowled, in decided
    matches. A team that is bowled out counts as having faced at least a full innings.
    """
    balls_per_innings = OVERS_PER_INNINGS * BALLS_PER_OVER
    min_balls = when(F.sum("is_wicket") >= WICKETS_PER_INNINGS, balls_per_innings)
    innings_totals = (
        filter_balls(models, slicers)
        .groupBy("match_id", "innings_number", "batting_team")
        .agg(
            F.sum("total_runs").alias("runs"),
            greatest(legal_balls(), min_balls).alias("balls"),
        )
    )

    def run_rate(team_col: str) -> Column:
        is_batting = (col("batting_team") == col(team_col)).cast("int")
        return try_divide(
            BALLS_PER_OVER * F.sum(is_batting * col("runs")),
            F.sum(is_batting * col("balls")),
        )

    group_keys = ["season", "team_name"]
    knockouts = models["int_match_results"].filter(
        col("event_stage").rlike(KNOCKOUT_STAGES)
    )
    match_teams = (
        filter_match_teams(models, slicers)
        .join(knockouts.select("match_id"), "match_id", "left_anti")
        .filter("season IS NOT NULL AND team_name <> opponent")
    )
    is_undecided = isnull("match_winner") & lower("result_type").isin(*SHARED_RESULTS)
    results = match_teams.groupBy(group_keys).agg(
        *match_and_win_counts(), count_if(is_undecided).alias("undecided")
    )
    net_run_rates = (
        match_teams.filter(isnotnull("match_winner"))
        .join(innings_totals, "match_id")
        .groupBy(group_keys)
        .agg((run_rate("team_name") - run_rate("opponent")).alias("net_run_rate"))
    )
    points = results.withColumn("points", 2 * col("wins") + col("undecided"))
    return merge_on_keys([points, net_run_rates], group_keys).orderBy(
        "season", desc("points"), desc("net_run_rate"), "team_name"
    )
