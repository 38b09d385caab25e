"""DuckDB reference queries for validating the Spark data quality jobs with default settings."""

from collections.abc import Iterable

from wicketlake.models.sql import with_model_ctes, team, text


def _union_all(statements: Iterable[str]) -> str:
    return " UNION ALL ".join(f"({statement})" for statement in statements)


def _label_columns(model: str, column: str) -> str:
    return f"'{model}' AS model, '{column}' AS column_name"


_FRESHNESS = """
    SELECT 'raw_matches' AS table_name, max(loaded_at) AS latest_loaded_at,
        (epoch_us(TIMESTAMP '2025-07-02') - epoch_us(max(loaded_at))) / 3600e6 AS age_hours,
        CASE WHEN age_hours <= 24 THEN 'pass' WHEN age_hours <= 72 THEN 'warn' ELSE 'error' END
            AS status
    FROM raw_matches"""

_NOT_NULL = _union_all(
    f"SELECT {_label_columns(model, column)}, match_id FROM {model} WHERE {column} IS NULL"
    for model, columns in {
        "stg_matches": ["match_id", "season", "toss_winner"],
        "fact_deliveries": ["delivery_key", "match_key", "batter_runs", "total_runs"],
        "fact_player_performance": [
            "performance_key",
            "player_key",
            "runs_scored",
            "wickets",
        ],
    }.items()
    for column in columns
)

_UNIQUE = _union_all(
    f"""SELECT {_label_columns(model, column)}, {column} AS value, count(*) AS occurrences
        FROM {model} GROUP BY ALL HAVING count({column}) > 1"""
    for model, column in [
        ("stg_matches", "match_id"),
        ("stg_deliveries", "delivery_id"),
        ("stg_teams", "team_id"),
        ("dim_player", "player_id"),
        ("dim_team", "team_id"),
        ("fact_player_performance", "performance_key"),
        ("bridge_match_team", "match_team_key"),
        ("bridge_player_match_team", "player_match_key"),
    ]
)

_ACCEPTED_VALUES = _union_all(
    f"""SELECT {_label_columns(model, column)}, {column}::VARCHAR AS value, count(*) AS occurrences
        FROM {model} WHERE {column} NOT IN ({values}) GROUP BY ALL"""
    for model, column, values in [
        ("stg_matches", "toss_decision", "'bat', 'field'"),
        ("fact_deliveries", "is_ball_faced", "0, 1"),
        ("bridge_match_team", "is_win", "0, 1"),
    ]
)

_RELATIONSHIPS = _union_all(
    f"""SELECT {_label_columns(model, column)}, match_id, {column} AS value, count(*) AS occurrences
        FROM {model} WHERE {column} IS NOT NULL AND {column} NOT IN (SELECT {parent_sql}) GROUP BY ALL"""
    for parent_sql, children in {
        "season_key FROM dim_season": [("fact_matches", "season_key")],
        "venue_key FROM dim_venue": [("fact_matches", "venue_key")],
        "team_key FROM dim_team": [
            ("fact_matches", "team_1_key"),
            ("fact_matches", "team_2_key"),
            ("fact_matches", "winner_key"),
            ("bridge_match_team", "team_key"),
            ("bridge_player_match_team", "team_key"),
        ],
        "team_name FROM dim_team": [
            ("stg_matches", "team_1"),
            ("stg_matches", "team_2"),
            ("stg_matches", "winner"),
        ],
        "match_key FROM dim_match": [
            ("fact_deliveries", "match_key"),
            ("fact_player_performance", "match_key"),
            ("bridge_match_team", "match_key"),
            ("bridge_player_match_team", "match_key"),
        ],
        "player_key FROM dim_player": [
            ("fact_player_performance", "player_key"),
            ("bridge_player_match_team", "player_key"),
        ],
    }.items()
    for model, column in children
)

_VALUE_RANGES = _union_all(
    f"""SELECT {_label_columns(model, column)}, match_id, {row_id} AS row_id, {column}::DOUBLE AS value
        FROM {model} WHERE {column} < {lower_bound}"""
    for model, row_id, column, lower_bound in [
        ("fact_deliveries", "delivery_id", "batter_runs", "0"),
        ("fact_deliveries", "delivery_id", "bowler_runs_conceded", "0"),
        ("fact_deliveries", "delivery_id", "total_runs", "batter_runs"),
        ("fact_player_performance", "player_name", "runs_scored", "0"),
        ("fact_player_performance", "player_name", "balls_faced", "0"),
        ("fact_player_performance", "player_name", "wickets", "0"),
        ("fact_player_performance", "player_name", "runs_conceded", "0"),
        ("fact_player_performance", "player_name", "balls_bowled", "0"),
        ("fact_player_performance", "player_name", "strike_rate", "0"),
    ]
)

_TEAM_VALUES = """
    SELECT match_id, team_1, team_2 FROM stg_matches WHERE list_unique([team_1, team_2]) < 2"""

_OUTCOME_INTEGRITY = """
    SELECT match_id, team_1, team_2, toss_winner, winner, eliminator, result_type, win_by_runs,
        win_by_wickets
    FROM (SELECT *, list_count([win_by_runs, win_by_wickets]) AS margins FROM int_match_results)
    WHERE margins = 2
        OR CASE result_type
            WHEN 'win' THEN winner IS NULL OR margins = 0
            WHEN 'tie' THEN winner IS NOT NULL END
        OR list_count([team_1, team_2]) = 2
            AND NOT list_has_all([team_1, team_2], [toss_winner, winner, eliminator])"""

# Normalize key order, whitespace and escapes, then strip the trailing ".0" from whole numbers.
_VERSION = r"""coalesce(
    regexp_replace(json_normalize(doc), '("(?:[^"\\]|\\.)*")|\.0\b', '\1', 'g'), raw_payload)"""

_SILENT_REVISIONS = f"""
    SELECT match_id, count(DISTINCT {_VERSION}) AS distinct_payload_versions,
        min(source_revision) AS earliest_revision, max(source_revision) AS latest_revision,
        min(loaded_at) AS first_loaded_at, max(loaded_at) AS latest_loaded_at
    FROM match_copies GROUP BY match_id HAVING distinct_payload_versions > 1"""

_PARTICIPATION = """
    SELECT match_id, 'sides' AS rule, NULL::VARCHAR AS player_name, NULL::VARCHAR AS team_name
    FROM fact_matches LEFT JOIN bridge_match_team USING (match_id)
    GROUP BY match_id, match_winner
    HAVING count(is_win) <> 2 OR sum(is_win) <> (match_winner IS NOT NULL)::INT
    UNION ALL
    SELECT match_id, 'roster_team', player_name, team_name
    FROM bridge_player_match_team JOIN fact_matches USING (match_id)
    WHERE (team_name IN (team_1, team_2)) IS NOT TRUE
    UNION ALL
    SELECT match_id, 'not_rostered', player_name, NULL
    FROM fact_player_performance ANTI JOIN bridge_player_match_team USING (match_id, player_name)"""

_RECONCILIATION = """
    SELECT match_id,
        expected[1] AS expected_runs, expected[2] AS expected_balls_faced,
        expected[3] AS expected_wickets, expected[4] AS expected_conceded,
        expected[5] AS expected_balls_bowled,
        actual[1] AS actual_runs, actual[2] AS actual_balls_faced, actual[3] AS actual_wickets,
        actual[4] AS actual_conceded, actual[5] AS actual_balls_bowled,
        (expected = actual) IS TRUE AS is_reconciled
    FROM (
        SELECT match_id, [
            sum(batter_runs), sum(is_ball_faced), sum(bowler_wickets), sum(bowler_runs_conceded),
            sum(1 - is_illegal_delivery)]::BIGINT[] AS expected
        FROM regular_balls GROUP BY ALL)
    FULL JOIN (
        SELECT match_id, [
            sum(runs_scored), sum(balls_faced), sum(wickets), sum(runs_conceded),
            sum(balls_bowled)]::BIGINT[] AS actual
        FROM fact_player_performance GROUP BY ALL
    ) USING (match_id)"""

_TEST_RESULTS = _union_all(
    f"""SELECT '{name}' AS test_name, count(*) AS failures,
            if(count(*) = 0, 'pass', {severity}) AS status
        FROM ({failing_rows})"""
    for name, failing_rows, severity in [
        (
            "source_freshness",
            f"FROM ({_FRESHNESS}) WHERE status <> 'pass'",
            "min(status)",
        ),
        ("dq_not_null", _NOT_NULL, "'error'"),
        ("dq_unique", _UNIQUE, "'error'"),
        ("dq_accepted_values", _ACCEPTED_VALUES, "'error'"),
        ("dq_relationships", _RELATIONSHIPS, "'error'"),
        ("dq_value_ranges", _VALUE_RANGES, "'error'"),
        ("dq_team_values", _TEAM_VALUES, "'error'"),
        ("dq_outcome_integrity", _OUTCOME_INTEGRITY, "'error'"),
        ("dq_silent_revisions", _SILENT_REVISIONS, "'warn'"),
        ("dq_participation", _PARTICIPATION, "'error'"),
        (
            "dq_performance_reconciliation",
            f"FROM ({_RECONCILIATION}) WHERE NOT is_reconciled",
            "'error'",
        ),
    ]
)

SOURCE_FRESHNESS = _FRESHNESS
DQ_NOT_NULL = with_model_ctes(_NOT_NULL)
DQ_UNIQUE = with_model_ctes(_UNIQUE)
DQ_ACCEPTED_VALUES = with_model_ctes(_ACCEPTED_VALUES)
DQ_RELATIONSHIPS = with_model_ctes(_RELATIONSHIPS)
DQ_VALUE_RANGES = with_model_ctes(_VALUE_RANGES)
DQ_TEAM_VALUES = with_model_ctes(_TEAM_VALUES)
DQ_OUTCOME_INTEGRITY = with_model_ctes(_OUTCOME_INTEGRITY)
DQ_SILENT_REVISIONS = with_model_ctes(_SILENT_REVISIONS)
DQ_PARTICIPATION = with_model_ctes(_PARTICIPATION)
DQ_PERFORMANCE_RECONCILIATION = with_model_ctes(_RECONCILIATION)

RUN_DATA_TESTS = with_model_ctes(
    f"SELECT *, bool_and(status <> 'error') OVER () AS gate_passed FROM ({_TEST_RESULTS})"
)

FEED_DOCUMENT_RECONCILIATION = with_model_ctes("""
    SELECT match_id, innings_number, over_number, ball_number,
        CASE WHEN match_id NOT IN (SELECT match_id FROM stg_matches) THEN 'unknown_match'
            WHEN document_runs IS NULL THEN 'only_in_feed'
            WHEN total_runs IS NULL THEN 'only_in_document'
            ELSE 'runs_differ' END AS problem,
        total_runs AS feed_runs, document_runs
    FROM feed_balls
    FULL JOIN (
        SELECT match_id, innings_number, over_number, ball_number,
            sum(total_runs)::BIGINT AS document_runs
        FROM stg_deliveries SEMI JOIN feed_balls USING (match_id) GROUP BY ALL
    ) USING (match_id, innings_number, over_number, ball_number)
    WHERE total_runs IS DISTINCT FROM document_runs""")

MATCH_REVISION_HISTORY = with_model_ctes(f"""
    WITH copies AS (
        SELECT match_id, loaded_at, file_hash, source_revision, md5({_VERSION}) AS version,
            {text("info->'$.venue'")} AS venue,
            coalesce({team("info->'$.outcome.winner'")}, {team("info->'$.outcome.eliminator'")})
                AS match_winner
        FROM match_copies),
    shown AS (
        SELECT DISTINCT ON (match_id, valid_from) *
        FROM (SELECT DISTINCT match_id, loaded_at AS valid_from FROM copies)
        JOIN copies USING (match_id) WHERE loaded_at <= valid_from
        ORDER BY source_revision DESC NULLS LAST, loaded_at DESC, file_hash),
    starts AS (
        FROM shown QUALIFY version IS DISTINCT FROM
            lag(version) OVER (PARTITION BY match_id ORDER BY valid_from))
    SELECT match_id, (row_number() OVER in_time)::INT AS period_number, valid_from,
        lead(valid_from) OVER in_time AS valid_to, file_hash, source_revision, venue, match_winner
    FROM starts WINDOW in_time AS (PARTITION BY match_id ORDER BY valid_from)""")
