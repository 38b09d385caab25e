"""Column test definitions for each model. To test another column, add it here."""

from wicketlake.quality.expectations import (
    AcceptedValues,
    ColumnTest,
    NotNull,
    Relationship,
    Satisfies,
    Unique,
)

# Maps each foreign key to the dimension table and column it references.
FOREIGN_KEYS = {
    "match_key": ("dim_match", "match_key"),
    "player_key": ("dim_player", "player_key"),
    "season_key": ("dim_season", "season_key"),
    "team_key": ("dim_team", "team_key"),
    "team_1_key": ("dim_team", "team_key"),
    "team_2_key": ("dim_team", "team_key"),
    "venue_key": ("dim_venue", "venue_key"),
    "winner_key": ("dim_team", "team_key"),
}
TOSS_DECISIONS = ("bat", "field")
FLAG_VALUES = (0, 1)
PERFORMANCE_COUNTS = (
    "runs_scored",
    "balls_faced",
    "wickets",
    "runs_conceded",
    "balls_bowled",
)


def not_null_tests(model: str, *columns: str) -> list[ColumnTest]:
    return [NotNull(model, column) for column in columns]


def unique_key_tests(model: str, *columns: str) -> list[ColumnTest]:
    """Return a not-null test and a uniqueness test for each column."""
    return [
        *not_null_tests(model, *columns),
        *(Unique(model, column) for column in columns),
    ]


def non_negative_tests(model: str, *columns: str) -> list[ColumnTest]:
    return [Satisfies(model, column, ">= 0") for column in columns]


def foreign_key_tests(model: str, *columns: str) -> list[ColumnTest]:
    return [Relationship(model, column, *FOREIGN_KEYS[column]) for column in columns]


# The five test groups below run in the quality gate on every refresh.

REQUIRED_VALUES = (
    *not_null_tests("stg_matches", "match_id", "season", "toss_winner"),
    *not_null_tests(
        "fact_deliveries", "delivery_key", "match_key", "batter_runs", "total_runs"
    ),
    *not_null_tests(
        "fact_player_performance",
        "performance_key",
        "player_key",
        "runs_scored",
        "wickets",
    ),
)

UNIQUE_VALUES = (
    Unique("stg_matches", "match_id"),
    Unique("stg_deliveries", "delivery_id"),
    Unique("stg_teams", "team_id"),
    Unique("dim_player", "player_id"),
    Unique("dim_team", "team_id"),
    Unique("fact_player_performance", "performance_key"),
    Unique("bridge_match_team", "match_team_key"),
    Unique("bridge_player_match_team", "player_match_key"),
)

ACCEPTED_VALUES = (
    AcceptedValues("stg_matches", "toss_decision", TOSS_DECISIONS),
    AcceptedValues("fact_deliveries", "is_ball_faced", FLAG_VALUES),
    AcceptedValues("bridge_match_team", "is_win", FLAG_VALUES),
)

RELATIONSHIPS = (
    *foreign_key_tests(
        "fact_matches",
        "season_key",
        "venue_key",
        "team_1_key",
        "team_2_key",
        "winner_key",
    ),
    *foreign_key_tests("fact_deliveries", "match_key"),
    *foreign_key_tests("fact_player_performance", "match_key", "player_key"),
    *foreign_key_tests("bridge_match_team", "match_key", "team_key"),
    *foreign_key_tests(
        "bridge_player_match_team", "match_key", "player_key", "team_key"
    ),
    Relationship("stg_matches", "team_1", "dim_team", "team_name"),
    Relationship("stg_matches", "team_2", "dim_team", "team_name"),
    Relationship("stg_matches", "winner", "dim_team", "team_name"),
)

VALUE_RANGES = (
    *non_negative_tests("fact_deliveries", "batter_runs", "bowler_runs_conceded"),
    Satisfies("fact_deliveries", "total_runs", ">= batter_runs"),
    *non_negative_tests("fact_player_performance", *PERFORMANCE_COUNTS, "strike_rate"),
)

# The full audit tests every layer, which shows where a bad value first appears.

STAGING_TESTS = (
    *unique_key_tests("stg_matches", "match_id"),
    *not_null_tests("stg_matches", "season", "toss_winner"),
    AcceptedValues("stg_matches", "toss_decision", TOSS_DECISIONS),
    *unique_key_tests("stg_deliveries", "delivery_id"),
    *not_null_tests(
        "stg_deliveries",
        "match_id",
        "batter",
        "bowler",
        "team_wickets",
        "bowler_wickets",
    ),
    Relationship("stg_deliveries", "match_id", "stg_matches", "match_id"),
    *unique_key_tests("stg_players", "player_id"),
    *not_null_tests("stg_players", "player_name"),
    *unique_key_tests("stg_teams", "team_id"),
    *not_null_tests("stg_teams", "team_name"),
)

INTERMEDIATE_TESTS = (
    *unique_key_tests("int_match_deliveries", "delivery_id"),
    *not_null_tests(
        "int_match_deliveries",
        "is_super_over",
        "is_ball_faced",
        "batter_runs",
        "total_runs",
        "bowler_runs_conceded",
    ),
    AcceptedValues("int_match_deliveries", "is_ball_faced", FLAG_VALUES),
    *non_negative_tests("int_match_deliveries", "batter_runs", "bowler_runs_conceded"),
    Satisfies("int_match_deliveries", "total_runs", ">= batter_runs"),
    Relationship("int_match_deliveries", "match_id", "dim_match", "match_id"),
    *not_null_tests("int_match_results", "result_type"),
)

MART_TESTS = (
    *unique_key_tests("dim_player", "player_key", "player_id"),
    *not_null_tests("dim_player", "player_name"),
    *unique_key_tests("dim_team", "team_key", "team_id"),
    *not_null_tests("dim_team", "team_name"),
    *unique_key_tests("dim_season", "season_key", "season"),
    *unique_key_tests("dim_venue", "venue_key", "venue"),
    *unique_key_tests("dim_match", "match_key", "match_id"),
    *not_null_tests("dim_match", "season_key"),
    *foreign_key_tests("dim_match", "season_key", "venue_key"),
    *unique_key_tests("fact_deliveries", "delivery_key"),
    *not_null_tests("fact_deliveries", "match_key", "batter_runs", "total_runs"),
    *foreign_key_tests("fact_deliveries", "match_key"),
    *non_negative_tests("fact_deliveries", "batter_runs"),
    Satisfies("fact_deliveries", "total_runs", ">= batter_runs"),
    *unique_key_tests("fact_matches", "match_key"),
    *not_null_tests("fact_matches", "season_key", "team_1_key", "team_2_key"),
    *foreign_key_tests(
        "fact_matches",
        "season_key",
        "venue_key",
        "team_1_key",
        "team_2_key",
        "winner_key",
    ),
    *unique_key_tests("fact_player_performance", "performance_key"),
    *not_null_tests(
        "fact_player_performance", "match_key", "player_key", *PERFORMANCE_COUNTS
    ),
    *foreign_key_tests("fact_player_performance", "match_key", "player_key"),
    *non_negative_tests("fact_player_performance", *PERFORMANCE_COUNTS),
    *unique_key_tests("fact_season_results", "season_key", "season"),
    *foreign_key_tests("fact_season_results", "season_key"),
    *unique_key_tests("bridge_match_team", "match_team_key"),
    *not_null_tests("bridge_match_team", "match_key", "team_key", "is_win"),
    *foreign_key_tests("bridge_match_team", "match_key", "team_key"),
    AcceptedValues("bridge_match_team", "is_win", FLAG_VALUES),
    *unique_key_tests("bridge_player_match_team", "player_match_key"),
    *not_null_tests("bridge_player_match_team", "match_key", "player_key", "team_key"),
    *foreign_key_tests(
        "bridge_player_match_team", "match_key", "player_key", "team_key"
    ),
)

COLUMN_TESTS = (*STAGING_TESTS, *INTERMEDIATE_TESTS, *MART_TESTS)
