"""Reference implementations of the models in DuckDB SQL over the input tables.

Tests compare the Spark jobs against these queries. The queries share no code with the jobs and
favour readability over performance.
"""


def spelling(value: str) -> str:
    """Return SQL that extracts a JSON string or integer as untrimmed text."""
    return f"if(json_type({value}) IN ('VARCHAR', 'BIGINT', 'UBIGINT'), {value}->>'$', NULL)"


def text(value: str) -> str:
    return f"nullif(trim({spelling(value)}, ' '), '')"


def parse_integer(expr: str) -> str:
    """Return SQL that parses a decimal string and rounds it to an integer."""
    return rf"""CASE WHEN regexp_full_match({expr}, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        THEN try_cast(round(try_cast({expr} AS DECIMAL(38, 18))) AS BIGINT) END"""


def number(value: str) -> str:
    return f"""CASE WHEN json_type({value}) = 'DOUBLE'
        THEN try_cast(round(({value})::DOUBLE) AS BIGINT)
        ELSE {parse_integer(f"({value}->>'$')")} END"""


def flag(value: str) -> str:
    return f"coalesce(({value})::VARCHAR = 'true', false)"


def standard_team_name(name: str) -> str:
    return f"""coalesce(
        (SELECT new_name FROM team_renames WHERE old_name = upper(trim({name}, ' '))),
        array_to_string(
            [upper(word[1]) || lower(word[2:]) FOR word IN split(trim({name}, ' '), ' ')], ' '))"""


def team(value: str) -> str:
    return standard_team_name(spelling(value))


def key(*columns: str) -> str:
    return (
        "md5("
        + " || '-' || ".join(f"coalesce({name}, '__null__')" for name in columns)
        + ")"
    )


def parsed(table: str) -> str:
    """Return a subquery that parses the raw payload into JSON column ``doc`` (null if invalid)."""
    return f"(SELECT *, try_cast(raw_payload AS JSON) AS doc FROM {table})"


MODEL_SQL = {
    "match_copies": f"""
        SELECT record_id AS match_id, {number("doc->'$.meta.revision'")} AS source_revision,
            source_file, file_hash, loaded_at, raw_payload, doc, doc->'$.info' AS info
        FROM {parsed("raw_matches")}""",
    "current_documents": """
        SELECT * FROM match_copies
        QUALIFY 1 = row_number() OVER (
            PARTITION BY match_id
            ORDER BY source_revision DESC NULLS LAST, loaded_at DESC, file_hash)""",
    "stg_matches": rf"""
        SELECT match_id, source_revision,
            {text("info->'$.season'")} AS season,
            lower({text("info->'$.event.stage'")}) AS event_stage,
            try_cast(regexp_extract({text("info->'$.dates[0]'")}, '^\d\d\d\d-\d\d-\d\d$') AS DATE)
                AS match_date,
            {text("info->'$.venue'")} AS venue,
            {team("info->'$.teams[0]'")} AS team_1,
            {team("info->'$.teams[1]'")} AS team_2,
            lower({text("info->'$.toss.decision'")}) AS toss_decision,
            {team("info->'$.toss.winner'")} AS toss_winner,
            {team("info->'$.outcome.winner'")} AS winner,
            {team("info->'$.outcome.eliminator'")} AS eliminator,
            {text("info->'$.outcome.result'")} AS result_type,
            {text("info->'$.outcome.method'")} AS result_method,
            {number("info->'$.outcome.by.runs'")} AS win_by_runs,
            {number("info->'$.outcome.by.wickets'")} AS win_by_wickets,
            source_file, file_hash, loaded_at
        FROM current_documents""",
    "listed_innings": """
        SELECT match_id, source_file, file_hash, loaded_at,
            unnest(items) AS turn, (generate_subscripts(items, 1) - 1)::INT AS innings_number
        FROM (SELECT *, json_extract(doc, '$.innings[*]') AS items FROM current_documents)""",
    "listed_overs": f"""
        SELECT * EXCLUDE (items), unnest(items) AS listed_over
        FROM (
            SELECT * EXCLUDE (turn), {team("turn->'$.team'")} AS batting_team,
                {flag("turn->'$.super_over'")} AS is_super_over,
                json_extract(turn, '$.overs[*]') AS items
            FROM listed_innings)""",
    "listed_balls": f"""
        SELECT * EXCLUDE (items),
            unnest(items) AS ball, (generate_subscripts(items, 1) - 1)::INT AS ball_number
        FROM (
            SELECT * EXCLUDE (listed_over),
                try_cast({number("listed_over->'$.over'")} AS INT) AS over_number,
                json_extract(listed_over, '$.deliveries[*]') AS items
            FROM listed_overs)""",
    "kept_balls": f"""
        SELECT *, concat_ws('-', match_id, innings_number, over_number, ball_number) AS delivery_id,
            {text("ball->'$.batter'")} AS batter, {text("ball->'$.bowler'")} AS bowler,
            json_extract(ball, '$.wickets[*]') AS wickets,
            [{spelling("wicket->'$.kind'")} FOR wicket IN wickets] AS kinds
        FROM listed_balls
        WHERE batter IS NOT NULL AND bowler IS NOT NULL AND over_number IS NOT NULL""",
    "stg_deliveries": f"""
        SELECT delivery_id, match_id, innings_number, over_number, ball_number, batting_team,
            is_super_over, batter, bowler,
            {text("ball->'$.non_striker'")} AS non_striker,
            coalesce({number("ball->'$.runs.batter'")}, 0) AS batter_runs,
            coalesce({number("ball->'$.runs.extras'")}, 0) AS extra_runs,
            coalesce({number("ball->'$.runs.total'")}, 0) AS total_runs,
            coalesce({number("ball->'$.extras.wides'")}, 0) AS wides,
            coalesce({number("ball->'$.extras.noballs'")}, 0) AS no_balls,
            coalesce({number("ball->'$.extras.byes'")}, 0) AS byes,
            coalesce({number("ball->'$.extras.legbyes'")}, 0) AS leg_byes,
            coalesce({number("ball->'$.extras.penalty'")}, 0) AS penalty_runs,
            {flag("ball->'$.runs.non_boundary'")} AS is_non_boundary,
            len([kind FOR kind IN kinds IF kind <> 'retired hurt']) AS team_wickets,
            len([kind FOR kind IN kinds IF kind IN
                ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')])
                AS bowler_wickets,
            {text("ball->'$.wickets[0].player_out'")} AS player_out,
            {text("ball->'$.wickets[0].kind'")} AS dismissal_kind,
            source_file, file_hash, loaded_at
        FROM kept_balls""",
    "stg_teams": f"""
        SELECT DISTINCT coalesce({text("doc->'$.id'")}, record_id) AS team_id,
            {standard_team_name("given_name")} AS team_name,
            {text("doc->'$.short_name'")} AS short_name, source_file, file_hash, loaded_at
        FROM (
            SELECT *, coalesce(
                {spelling("doc->'$.name'")}, {spelling("doc->'$.team_name'")}, record_id
            ) AS given_name
            FROM {parsed("raw_teams")})""",
    "roster_entries": f"""
        SELECT *, {text("listed")} AS player_name
        FROM (
            SELECT * EXCLUDE (names), unnest(json_extract(names, '$[*]')) AS listed
            FROM (
                SELECT match_id, source_file, file_hash, loaded_at,
                    unnest(json_keys(info, '$.players')) AS side,
                    unnest(json_extract(info, '$.players.*')) AS names
                FROM match_copies))
        WHERE player_name IS NOT NULL""",
    "stg_players": f"""
        SELECT player_name, player_id, playing_role, nationality, source_file, file_hash, loaded_at
        FROM (
            SELECT 'feed' AS origin, record_id, source_file, file_hash, loaded_at,
                CASE WHEN (doc->>'$.name') IS NULL THEN {text("doc->'$.player_name'")}
                    ELSE {text("doc->'$.name'")} END AS player_name,
                coalesce({text("doc->'$.id'")}, record_id) AS player_id,
                {text("doc->'$.role'")} AS playing_role,
                {text("doc->'$.nationality'")} AS nationality
            FROM {parsed("raw_players")}
            UNION ALL
            SELECT 'roster', match_id, source_file, file_hash, loaded_at, player_name,
                md5(listed->>'$'), NULL, NULL
            FROM roster_entries)
        WHERE player_name IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY player_name
            ORDER BY origin, loaded_at DESC, player_id, file_hash, record_id)""",
    "feed_balls": f"""
        SELECT * EXCLUDE (file_hash, record_id)
        FROM (
            SELECT {text("doc->'$.match_id'")} AS match_id,
                try_cast({number("doc->'$.innings'")} AS INT) AS innings_number,
                try_cast({number("doc->'$.over'")} AS INT) AS over_number,
                try_cast({number("doc->'$.ball'")} AS INT) AS ball_number,
                {team("doc->'$.team'")} AS batting_team,
                {text("doc->'$.batter'")} AS batter,
                {text("doc->'$.bowler'")} AS bowler,
                coalesce({number("doc->'$.runs'")}, 0) AS total_runs,
                {text("doc->'$.wicket_kind'")} AS wicket_kind,
                loaded_at, file_hash, record_id
            FROM {parsed("raw_deliveries")})
        WHERE COLUMNS(['match_id', 'innings_number', 'over_number', 'ball_number']) IS NOT NULL
        QUALIFY 1 = row_number() OVER (
            PARTITION BY match_id, innings_number, over_number, ball_number
            ORDER BY loaded_at DESC, file_hash, record_id)""",
    "int_match_results": """
        SELECT match_id, season, event_stage, match_date, venue, team_1, team_2, toss_winner,
            toss_decision, winner, eliminator, result_method,
            coalesce(result_type, if(winner IS NULL, 'unknown', 'win')) AS result_type,
            win_by_runs, win_by_wickets, coalesce(winner, eliminator) AS match_winner,
            if(match_winner IN (team_1, team_2), match_winner, NULL) AS winner_side,
            source_file, file_hash, loaded_at
        FROM stg_matches""",
    "int_match_deliveries": """
        SELECT * EXCLUDE (
                is_non_boundary, team_wickets, bowler_wickets, source_file, file_hash, loaded_at),
            (NOT is_non_boundary AND batter_runs = 4)::INT AS is_four,
            (NOT is_non_boundary AND batter_runs = 6)::INT AS is_six,
            team_wickets AS is_wicket, bowler_wickets,
            total_runs - (byes + leg_byes + penalty_runs) AS bowler_runs_conceded,
            (wides = 0)::INT AS is_ball_faced,
            (wides > 0 OR no_balls > 0)::INT AS is_illegal_delivery,
            is_non_boundary, source_file, file_hash, loaded_at
        FROM stg_deliveries""",
    "regular_balls": "SELECT * FROM int_match_deliveries WHERE NOT is_super_over",
    "int_player_match_performance": """
        SELECT *,
            coalesce(round(1e4 * runs_scored / nullif(balls_faced, 0)) / 100, 0) AS strike_rate,
            round(1e2 * runs_conceded / nullif(wickets, 0)) / 100 AS bowling_average
        FROM (
            SELECT match_id, player_name,
                sum(bats * batter_runs)::BIGINT AS runs_scored,
                sum(bats * is_ball_faced)::BIGINT AS balls_faced,
                sum(bats * is_four)::BIGINT AS fours,
                sum(bats * is_six)::BIGINT AS sixes,
                sum(bowls * bowler_wickets)::BIGINT AS wickets,
                sum(bowls * bowler_runs_conceded)::BIGINT AS runs_conceded,
                sum(bowls * (1 - is_illegal_delivery))::BIGINT AS balls_bowled
            FROM (
                SELECT *, unnest([batter, bowler]) AS player_name,
                    unnest([1, 0]) AS bats, unnest([0, 1]) AS bowls
                FROM regular_balls)
            GROUP BY ALL)""",
    "fact_matches": f"""
        SELECT match_id, md5(match_id) AS match_key,
            {key("season")} AS season_key, {key("venue")} AS venue_key,
            {key("team_1")} AS team_1_key, {key("team_2")} AS team_2_key,
            md5(match_winner) AS winner_key, match_date, season, venue, team_1, team_2,
            toss_winner, toss_decision, winner, eliminator, match_winner, result_type,
            result_method, win_by_runs, win_by_wickets, source_file, loaded_at
        FROM int_match_results""",
    "fact_deliveries": f"""
        SELECT md5(delivery_id) AS delivery_key, md5(match_id) AS match_key,
            md5(batter) AS batter_key, md5(bowler) AS bowler_key,
            {key("batting_team")} AS batting_team_key, * EXCLUDE (is_non_boundary, file_hash)
        FROM int_match_deliveries""",
    "fact_player_performance": f"""
        SELECT match_id, player_name, {key("match_id", "player_name")} AS performance_key,
            md5(match_id) AS match_key, md5(player_name) AS player_key,
            * EXCLUDE (match_id, player_name)
        FROM int_player_match_performance""",
    "dim_match": "SELECT * EXCLUDE (winner_key) FROM fact_matches",
    "dim_season": f"""
        SELECT DISTINCT season, md5(season) AS season_key, {parse_integer("season")} AS season_number
        FROM stg_matches WHERE season IS NOT NULL""",
    "dim_venue": """
        SELECT DISTINCT venue, md5(venue) AS venue_key, venue AS standardized_venue
        FROM stg_matches WHERE venue IS NOT NULL""",
    "dim_player": """
        SELECT player_name, md5(player_name) AS player_key, * EXCLUDE (player_name, file_hash)
        FROM stg_players""",
    "dim_team": """
        SELECT team_name, md5(team_name) AS team_key, coalesce(team_id, team_key) AS team_id,
            short_name, source_file, loaded_at
        FROM (SELECT DISTINCT unnest([team_1, team_2]) AS team_name FROM stg_matches)
        FULL JOIN (
            SELECT DISTINCT ON (team_name) * FROM stg_teams
            ORDER BY loaded_at DESC, team_id, file_hash, short_name NULLS LAST, source_file
        ) USING (team_name)
        WHERE team_name IS NOT NULL""",
    "fact_season_results": """
        SELECT season, season_key, match_winner AS champion, match_id AS final_match_id
        FROM dim_season
        LEFT JOIN (
            SELECT * FROM int_match_results WHERE event_stage = 'final'
            QUALIFY count(*) OVER (PARTITION BY season) = 1 AND match_winner IS NOT NULL
        ) USING (season)""",
    "bridge_match_team": f"""
        SELECT {key("match_id", "team_name")} AS match_team_key, md5(match_id) AS match_key,
            {key("team_name")} AS team_key, match_id, team_name, opponent,
            if(team_name = match_winner, 1, 0) AS is_win
        FROM (
            SELECT *, unnest([team_1, team_2]) AS team_name, unnest([team_2, team_1]) AS opponent
            FROM int_match_results)""",
    "bridge_player_match_team": f"""
        SELECT *, {key("match_id", "player_name")} AS player_match_key, md5(match_id) AS match_key,
            md5(player_name) AS player_key, md5(team_name) AS team_key
        FROM (
            SELECT DISTINCT match_id, player_name, {standard_team_name("side")} AS team_name
            FROM roster_entries SEMI JOIN current_documents USING (match_id, file_hash))""",
}

MODEL_CTES = (
    "WITH " + ",\n".join(f"{name} AS ({sql})" for name, sql in MODEL_SQL.items()) + "\n"
)


def with_model_ctes(query: str) -> str:
    """Prepend the model CTEs so that the query can reference models by name."""
    return f"{MODEL_CTES}SELECT * FROM ({query})"


STG_MATCHES = with_model_ctes("FROM stg_matches")
STG_DELIVERIES = with_model_ctes("FROM stg_deliveries")
STG_PLAYERS = with_model_ctes("FROM stg_players")
STG_TEAMS = with_model_ctes("FROM stg_teams")
CURRENT_FEED_BALLS = with_model_ctes("FROM feed_balls")
INT_MATCH_RESULTS = with_model_ctes("FROM int_match_results")
INT_MATCH_DELIVERIES = with_model_ctes("FROM int_match_deliveries")
INT_PLAYER_MATCH_PERFORMANCE = with_model_ctes("FROM int_player_match_performance")
DIM_MATCH = with_model_ctes("FROM dim_match")
DIM_PLAYER = with_model_ctes("FROM dim_player")
DIM_SEASON = with_model_ctes("FROM dim_season")
DIM_TEAM = with_model_ctes("FROM dim_team")
DIM_VENUE = with_model_ctes("FROM dim_venue")
FACT_MATCHES = with_model_ctes("FROM fact_matches")
FACT_DELIVERIES = with_model_ctes("FROM fact_deliveries")
FACT_PLAYER_PERFORMANCE = with_model_ctes("FROM fact_player_performance")
FACT_SEASON_RESULTS = with_model_ctes("FROM fact_season_results")
BRIDGE_MATCH_TEAM = with_model_ctes("FROM bridge_match_team")
BRIDGE_PLAYER_MATCH_TEAM = with_model_ctes("FROM bridge_player_match_team")

CURRENT_MATCH_DOCUMENTS = with_model_ctes(
    "SELECT * EXCLUDE (doc, info) FROM current_documents"
)

STANDARDIZE_TEAM_NAMES = with_model_ctes(f"""
    WITH found AS (
        SELECT unnest(
            json_extract(info, '$.teams[*]') || json_extract(
                info, ['$.toss.winner', '$.outcome.winner', '$.outcome.eliminator'])) AS name
        FROM match_copies
        UNION SELECT unnest(json_extract(doc, '$.innings[*].team')) FROM match_copies
        UNION SELECT to_json(unnest(json_keys(info, '$.players'))) FROM match_copies)
    SELECT spelling, {standard_team_name("spelling")} AS team_name,
        upper(trim(spelling, ' ')) IN (SELECT old_name FROM team_renames) AS is_renamed
    FROM (SELECT DISTINCT {spelling("name")} AS spelling FROM found)
    WHERE spelling IS NOT NULL""")

DISMISSAL_EVENTS = with_model_ctes(f"""
    SELECT delivery_id, match_id, (place - 1)::INT AS wicket_number, is_super_over, bowler,
        {text("wicket->'$.player_out'")} AS player_out,
        {text("wicket->'$.kind'")} AS dismissal_kind,
        list_aggregate(
            [{text("name")} FOR name IN json_extract(wicket, '$.fielders[*].name')],
            'string_agg', '; ') AS fielders,
        (kind <> 'retired hurt') IS TRUE AS is_team_wicket,
        (kind IN ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')) IS TRUE
            AS is_bowler_wicket
    FROM (
        SELECT *, unnest(wickets) AS wicket, unnest(kinds) AS kind,
            generate_subscripts(wickets, 1) AS place
        FROM kept_balls)""")
