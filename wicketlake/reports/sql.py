"""DuckDB reference queries for the reports with default slicers, used to test job output."""

from wicketlake.models.sql import with_model_ctes

_TEAM = "'Varrowgate Kestrels'"
_VENUE = "'Tessomere Oval'"
_TEAM_PLAYED = f"{_TEAM} IN (team_1, team_2)"
_PLAYER_ON_ROSTER = """match_id IN (
    SELECT match_id FROM bridge_player_match_team WHERE player_name = 'TQ Halvarreth')"""
_MATCH_TEAMS = "bridge_match_team JOIN fact_matches USING (match_id)"
_ROSTERED_PERFORMANCES = "fact_player_performance SEMI JOIN bridge_player_match_team USING (match_id, player_name)"
_TEAM_PERFORMANCES = f"""fact_player_performance
    SEMI JOIN (FROM bridge_player_match_team WHERE team_name = {_TEAM})
    USING (match_id, player_name)"""
MATCHES_WITH_TOTALS = """fact_matches LEFT JOIN (
    SELECT match_id, sum(total_runs)::BIGINT AS match_runs, sum(is_wicket) AS match_wickets,
        count(*) AS match_balls
    FROM regular_balls GROUP BY ALL) USING (match_id)"""
_UNROUNDED_RATES = """
    coalesce(100 * sum(runs_scored) / nullif(sum(balls_faced), 0), 0) AS strike_rate,
    coalesce(6 * sum(runs_conceded) / nullif(sum(balls_bowled), 0), 0) AS economy_rate"""
_COUNTS = """SELECT
    (SELECT count(*) FROM fact_matches) AS matches, (SELECT count(*) FROM dim_season) AS seasons,
    (SELECT count(*) FROM dim_player) AS players, (SELECT count(*) FROM dim_team) AS teams"""
_SEASON_PERFORMERS = f"""
    SELECT player_name, sum(runs_scored)::BIGINT AS runs, sum(wickets)::BIGINT AS wickets
    FROM {_TEAM_PERFORMANCES} JOIN fact_matches USING (match_id)
    WHERE season = '2022' AND {_TEAM_PLAYED} GROUP BY ALL"""


def _standings_sql(condition: str = "true") -> str:
    return f"""
        SELECT team_name, count(DISTINCT match_id) AS matches_played, sum(is_win)::BIGINT AS wins,
            round(1e3 * wins / matches_played) / 10 AS win_percentage
        FROM {_MATCH_TEAMS} WHERE {condition} GROUP BY team_name"""


def _leaderboard_sql(performances: str = "fact_player_performance") -> str:
    return f"""
        SELECT *, round(1e4 * runs / nullif(balls_faced, 0)) / 100 AS strike_rate,
            round(6e2 * runs_conceded / nullif(balls_bowled, 0)) / 100 AS economy_rate
        FROM (
            SELECT player_name, sum(runs_scored)::BIGINT AS runs,
                {_sum_columns_sql("wickets", "balls_faced", "runs_conceded", "balls_bowled")}
            FROM {performances} GROUP BY ALL)"""


def _match_list_sql(condition: str = "true") -> str:
    return f"""
        SELECT match_key, match_date, season, venue, team_1, team_2, match_winner AS winner,
            toss_winner, toss_decision, win_by_runs, win_by_wickets
        FROM fact_matches LEFT JOIN dim_season USING (season) WHERE {condition}"""


def _sum_columns_sql(*columns: str) -> str:
    return ", ".join(f"sum({name})::BIGINT AS {name}" for name in columns)


OVERVIEW_COUNTS = with_model_ctes(_COUNTS)

FILTER_OPTIONS = with_model_ctes("""
    SELECT 'season' AS slicer, season AS value FROM dim_season
    UNION SELECT 'team', team_name FROM dim_team
    UNION SELECT 'player', player_name FROM dim_player
    UNION SELECT 'venue', venue FROM dim_venue""")

PAGE_KPIS = with_model_ctes(f"""
    FROM (
        SELECT first(team_name ORDER BY wins DESC, team_name) AS leading_team,
            max(wins) AS most_wins, max(win_percentage) AS best_win_percentage
        FROM ({_standings_sql("team_name IS NOT NULL")}))
    POSITIONAL JOIN (
        SELECT first(player_name ORDER BY runs DESC, player_name) AS top_run_scorer,
            max(runs) AS top_runs,
            first(player_name ORDER BY wickets DESC, player_name) AS top_wicket_taker,
            count(*) AS players_in_view
        FROM ({_leaderboard_sql()}))""")

DATA_COVERAGE = with_model_ctes("""
    SELECT first(season ORDER BY match_date, season) AS earliest_season,
        last(season ORDER BY match_date, season) AS latest_season,
        min(match_date) AS first_match_date, max(match_date) AS last_match_date,
        (SELECT max(loaded_at) FROM fact_matches) AS refreshed_at
    FROM fact_matches WHERE match_date IS NOT NULL AND season IS NOT NULL""")

SLICER_TOTALS = with_model_ctes(
    f"""
    WITH totals AS (FROM {MATCHES_WITH_TOTALS}),
    teams AS (
        SELECT match_id, team_name FROM bridge_match_team
        UNION SELECT match_id, NULL FROM fact_matches)
    SELECT season, team_name, venue, count(*) AS matches,
        coalesce(sum(match_runs), 0)::BIGINT AS total_runs,
        coalesce(sum(match_wickets), 0)::BIGINT AS total_wickets,
        total_runs / matches AS runs_per_match
    FROM totals JOIN teams USING (match_id)
    GROUP BY team_name, CUBE (season, venue)
    HAVING (season IS NULL)::INT = grouping(season) AND (venue IS NULL)::INT = grouping(venue)"""
)

TEAM_STANDINGS = with_model_ctes(_standings_sql())

TEAM_STANDINGS_SLICED = with_model_ctes(
    _standings_sql(f"{_TEAM_PLAYED} AND {_PLAYER_ON_ROSTER}")
)

TOP_TEAMS = with_model_ctes(f"""
    SELECT row_number() OVER (ORDER BY wins DESC, team_name)::INT AS position, team_name, wins
    FROM ({_standings_sql("team_name IS NOT NULL")}) QUALIFY position <= 5""")

TEAM_WINS_BY_SEASON = with_model_ctes(f"""
    SELECT season, team_name, count(DISTINCT match_id) AS matches, sum(is_win)::BIGINT AS wins
    FROM {_MATCH_TEAMS} GROUP BY ALL""")

HEAD_TO_HEAD = with_model_ctes(f"""
    SELECT opponent, count(*) AS matches, sum(is_win)::BIGINT AS team_wins
    FROM {_MATCH_TEAMS} WHERE team_name = {_TEAM} AND venue = {_VENUE} GROUP BY ALL""")

HEAD_TO_HEAD_MATRIX = with_model_ctes("""
    SELECT team_name, opponent, count(DISTINCT match_id) AS matches, sum(is_win)::BIGINT AS wins,
        wins / matches AS win_fraction
    FROM bridge_match_team WHERE team_name IS NOT NULL AND opponent IS NOT NULL
    GROUP BY team_name, opponent""")

HOME_AWAY_RECORDS = with_model_ctes("""
    SELECT team_1 AS home_team, team_2 AS away_team,
        home.short_name AS home_short_name, away.short_name AS away_short_name,
        count(*) AS matches,
        count(*) FILTER (match_winner = team_1) AS home_wins,
        count(*) FILTER (match_winner = team_2) AS away_wins,
        count(*) FILTER (match_winner IS NULL) AS undecided
    FROM fact_matches
    JOIN dim_team home ON home.team_name = team_1
    JOIN dim_team away ON away.team_name = team_2
    GROUP BY ALL""")

TEAM_MEASURES = with_model_ctes(f"""
    SELECT team_name, team_matches, team_wins, losses, team_wins / team_matches AS win_fraction,
        coalesce(scored, 0)::BIGINT AS runs, runs / team_matches AS runs_per_match, latest_season
    FROM (
        SELECT team_name, count(DISTINCT match_id) AS team_matches,
            sum(is_win)::BIGINT AS team_wins,
            count(DISTINCT match_id) FILTER (match_winner <> team_name) AS losses,
            last(season ORDER BY match_date, season)
                FILTER (match_date IS NOT NULL AND season IS NOT NULL) AS latest_season
        FROM {_MATCH_TEAMS} WHERE team_name IS NOT NULL GROUP BY ALL)
    LEFT JOIN (
        SELECT batting_team AS team_name, sum(total_runs) AS scored FROM regular_balls GROUP BY ALL
    ) USING (team_name)""")

LEAGUE_TABLES = with_model_ctes(f"""
    WITH batting AS (
        SELECT match_id, batting_team, sum(runs) AS runs, sum(balls) / 6 AS overs
        FROM (
            SELECT match_id, innings_number, batting_team, sum(total_runs) AS runs,
                greatest(sum(1 - is_illegal_delivery), if(sum(is_wicket) >= 10, 120, 0)) AS balls
            FROM regular_balls JOIN fact_matches USING (match_id)
            WHERE match_winner IS NOT NULL GROUP BY ALL)
        GROUP BY ALL)
    SELECT season, team_name, count(*) AS matches, sum(is_win)::BIGINT AS wins,
        count(*) FILTER (
            match_winner IS NULL AND lower(result_type) IN ('tie', 'draw', 'no result')
        ) AS undecided,
        2 * wins + undecided AS points,
        sum(scored) / nullif(sum(faced), 0) - sum(conceded) / nullif(sum(bowled), 0) AS net_run_rate
    FROM {_MATCH_TEAMS}
    LEFT JOIN batting own (match_id, team_name, scored, faced) USING (match_id, team_name)
    LEFT JOIN batting other (match_id, opponent, conceded, bowled) USING (match_id, opponent)
    WHERE season IS NOT NULL AND team_name <> opponent AND match_id NOT IN (
        SELECT match_id FROM stg_matches
        WHERE regexp_matches(event_stage, 'final|qualifier|eliminator|play.?off|knock.?out'))
    GROUP BY season, team_name""")

PLAYER_LEADERBOARD = with_model_ctes(_leaderboard_sql())

PLAYER_LEADERBOARD_FOR_TEAM = with_model_ctes(_leaderboard_sql(_TEAM_PERFORMANCES))

TOP_PLAYERS = with_model_ctes(f"""
    SELECT board,
        row_number() OVER (PARTITION BY board ORDER BY total DESC, player_name)::INT AS position,
        player_name, total
    FROM (
        SELECT player_name, unnest(['runs', 'wickets']) AS board, unnest([runs, wickets]) AS total
        FROM ({_leaderboard_sql()}))
    QUALIFY position <= 10""")

PLAYER_MEASURES = with_model_ctes(f"""
    SELECT team_name, player_name, count(*) AS matches,
        {_sum_columns_sql("runs_scored", "balls_faced", "fours", "sixes")},
        sum(wickets)::BIGINT AS wickets_taken, {_sum_columns_sql("runs_conceded", "balls_bowled")},
        {_UNROUNDED_RATES}
    FROM bridge_player_match_team LEFT JOIN fact_player_performance USING (match_id, player_name)
    GROUP BY ALL""")

PLAYER_COMPARISON = with_model_ctes(f"""
    SELECT player_name, playing_role, nationality,
        {_sum_columns_sql("runs_scored", "balls_faced", "fours", "sixes")},
        {_sum_columns_sql("wickets", "runs_conceded", "balls_bowled")}, {_UNROUNDED_RATES}
    FROM {_ROSTERED_PERFORMANCES} JOIN dim_player USING (player_name)
    GROUP BY ALL HAVING sum(balls_faced) >= 60 OR sum(balls_bowled) >= 60""")

BATTER_BOWLER_MATCHUPS = with_model_ctes("""
    SELECT batter, bowler, striker.playing_role AS batter_role, other.playing_role AS bowler_role,
        count(DISTINCT match_id) AS matches, sum(batter_runs)::BIGINT AS runs,
        sum(is_ball_faced)::BIGINT AS balls_faced, sum(is_four)::BIGINT AS fours,
        sum(is_six)::BIGINT AS sixes, sum(bowler_wickets)::BIGINT AS wickets,
        100 * sum(batter_runs) / nullif(sum(is_ball_faced), 0) AS strike_rate
    FROM regular_balls
    LEFT JOIN dim_player striker ON striker.player_name = batter
    LEFT JOIN dim_player other ON other.player_name = bowler
    GROUP BY ALL""")

PLAYER_CAREER_PROGRESS = with_model_ctes("""
    SELECT player_name, match_id, match_date, row_number() OVER career AS appearance,
        (sum(runs_scored) OVER career)::BIGINT AS career_runs,
        (sum(wickets) OVER career)::BIGINT AS career_wickets,
        (sum(runs_scored) OVER (career ROWS 4 PRECEDING))::BIGINT AS recent_runs
    FROM fact_player_performance JOIN fact_matches USING (match_id)
    WHERE match_date IS NOT NULL
    WINDOW career AS (PARTITION BY player_name ORDER BY match_date, match_id)""")

MATCH_LIST = with_model_ctes(_match_list_sql())

MATCH_LIST_SLICED = with_model_ctes(
    _match_list_sql(f"""season_number BETWEEN 2018 AND 2024 AND match_winner = {_TEAM}
        AND toss_decision = 'field' AND result_type = 'win'""")
)

MATCH_KPIS = with_model_ctes(f"""
    SELECT count(*) AS matches, count(DISTINCT venue) AS venues,
        max(coalesce(win_by_runs, 0)) AS highest_run_margin
    FROM fact_matches WHERE {_PLAYER_ON_ROSTER}""")

VENUE_AND_TOSS_COUNTS = with_model_ctes("""
    SELECT chart,
        row_number() OVER (PARTITION BY chart ORDER BY count(*) DESC, value)::INT AS position,
        value, count(*) AS matches
    FROM (
        SELECT unnest(['venue', 'toss_decision']) AS chart, unnest([venue, toss_decision]) AS value
        FROM fact_matches)
    WHERE value IS NOT NULL GROUP BY chart, value
    QUALIFY position <= 12 OR chart <> 'venue'""")

HIGH_SCORING_MATCHES = with_model_ctes(f"""
    SELECT row_number() OVER (ORDER BY match_runs DESC, match_id)::INT AS position,
        match_id, match_date, team_1, team_2, venue, match_runs AS total_runs
    FROM {MATCHES_WITH_TOTALS} WHERE match_balls > 0 QUALIFY position <= 10""")

TOSS_SHARE_BY_SEASON = with_model_ctes("""
    SELECT season, toss_decision, count(*) AS matches,
        count(*) / sum(count(*)) OVER (PARTITION BY season) AS share
    FROM fact_matches WHERE toss_decision IS NOT NULL GROUP BY season, toss_decision""")

MARGIN_HISTOGRAM = with_model_ctes("""
    SELECT margin_type, bin_start, count(*) AS matches
    FROM (
        SELECT 'runs' AS margin_type, floor(win_by_runs / 10)::BIGINT * 10 AS bin_start
        FROM fact_matches
        UNION ALL SELECT 'wickets', win_by_wickets FROM fact_matches)
    WHERE bin_start IS NOT NULL GROUP BY ALL""")

MATCH_DRILL_THROUGH = with_model_ctes(f"""
    SELECT match_id, match_date, venue, team_1, team_2, match_winner, innings_number, over_number,
        ball_number, is_super_over, batting_team, batter, bowler, batter_runs, extra_runs,
        total_runs, is_wicket, player_out, dismissal_kind
    FROM dim_match JOIN fact_deliveries USING (match_id)
    WHERE season = '2022' AND {_TEAM_PLAYED}""")

INNINGS_SCORECARDS = with_model_ctes("""
    SELECT match_id, innings_number, batting_team, is_super_over, sum(total_runs)::BIGINT AS runs,
        sum(is_wicket)::BIGINT AS wickets, sum(extra_runs)::BIGINT AS extras,
        sum(is_four)::BIGINT AS fours, sum(is_six)::BIGINT AS sixes,
        count(*) FILTER (is_illegal_delivery = 0) AS legal_balls,
        6 * runs / nullif(legal_balls, 0) AS run_rate,
        first(batter ORDER BY score DESC, batter) AS top_scorer, max(score)::BIGINT AS top_score
    FROM (
        SELECT *, sum(batter_runs) OVER (PARTITION BY match_id, innings_number, batter) AS score
        FROM fact_deliveries)
    GROUP BY match_id, innings_number, batting_team, is_super_over""")

BATTING_PARTNERSHIPS = with_model_ctes("""
    SELECT match_id, innings_number, batting_team, (fallen + 1)::BIGINT AS for_wicket,
        least(batter, non_striker) AS batter_1,
        if(non_striker < batter, batter, non_striker) AS batter_2,
        sum(total_runs)::BIGINT AS runs, count(*) FILTER (is_illegal_delivery = 0) AS legal_balls,
        max(is_wicket) = 0 AND min(from_the_end) = 1 AS is_unbroken
    FROM (
        SELECT *, coalesce(sum(is_wicket) OVER (
            PARTITION BY match_id, innings_number ORDER BY over_number, ball_number
            RANGE UNBOUNDED PRECEDING EXCLUDE GROUP), 0) AS fallen,
            rank() OVER (
                PARTITION BY match_id, innings_number ORDER BY over_number DESC, ball_number DESC
            ) AS from_the_end
        FROM regular_balls)
    GROUP BY ALL""")

OVER_RUN_RATES = with_model_ctes("""
    SELECT batting_team, over_number, count(DISTINCT (match_id, innings_number)) AS innings,
        sum(total_runs)::BIGINT AS runs, sum(is_wicket)::BIGINT AS wickets,
        (sum(is_four) + sum(is_six))::BIGINT AS boundaries,
        count(*) FILTER (is_illegal_delivery = 0) AS legal_balls,
        6 * runs / nullif(legal_balls, 0) AS run_rate
    FROM regular_balls GROUP BY batting_team, over_number""")

SEASON_TRENDS = with_model_ctes(f"""
    SELECT season, count(*) AS matches, sum(match_runs)::BIGINT AS runs,
        sum(match_wickets)::BIGINT AS wickets
    FROM {MATCHES_WITH_TOTALS} GROUP BY ALL""")

SEASON_CHAMPIONS_SLICED = with_model_ctes(
    f"""
    SELECT season, champion, final_match_id, coalesce(champion, 'Not available') AS champion_label
    FROM fact_season_results
    SEMI JOIN (FROM fact_matches WHERE venue = {_VENUE} AND {_PLAYER_ON_ROSTER}) USING (season)"""
)

SEASON_PERFORMERS = with_model_ctes(_SEASON_PERFORMERS)

SEASON_HEADLINES = with_model_ctes(f"""
    SELECT
        coalesce((
            SELECT champion FROM fact_season_results
            SEMI JOIN (FROM fact_matches WHERE season = '2022' AND {_TEAM_PLAYED}) USING (season)
        ), 'Not available') AS champion,
        coalesce(first(player_name ORDER BY runs DESC, player_name), 'Not available')
            AS top_run_scorer,
        coalesce(first(player_name ORDER BY wickets DESC, player_name), 'Not available')
            AS top_wicket_taker
    FROM ({_SEASON_PERFORMERS})""")

SEASON_CARDS = with_model_ctes(f"""
    FROM (
        SELECT season, count(*) AS matches, avg(coalesce(match_runs, 0)) AS runs_per_match,
            max(match_runs) AS highest_match_total
        FROM {MATCHES_WITH_TOTALS} WHERE season IS NOT NULL GROUP BY ALL)
    LEFT JOIN (
        SELECT season,
            first(player_name ORDER BY runs_scored DESC, player_name) AS leading_batter,
            max(runs_scored) AS leading_runs,
            first(player_name ORDER BY wickets DESC, player_name) AS leading_bowler,
            max(wickets) AS leading_wickets
        FROM (
            SELECT season, player_name, {_sum_columns_sql("runs_scored", "wickets")}
            FROM fact_player_performance JOIN fact_matches USING (match_id) GROUP BY ALL)
        GROUP BY ALL
    ) USING (season)""")

EXECUTIVE_MEASURES = with_model_ctes(f"""
    WITH careers AS (
        SELECT player_name, {_sum_columns_sql("runs_scored", "wickets")} FROM {_ROSTERED_PERFORMANCES} GROUP BY ALL)
    SELECT matches AS total_matches, seasons AS total_seasons, players AS total_players,
        teams AS total_teams,
        (SELECT sum(total_runs)::BIGINT FROM regular_balls) AS total_runs,
        (SELECT sum(is_wicket)::BIGINT FROM regular_balls) AS total_wickets,
        (SELECT string_agg(player_name, ', ' ORDER BY player_name) FROM careers
            WHERE runs_scored = (SELECT max(runs_scored) FROM careers)) AS highest_run_scorer,
        (SELECT string_agg(player_name, ', ' ORDER BY player_name) FROM careers
            WHERE wickets = (SELECT max(wickets) FROM careers)) AS highest_wicket_taker
    FROM ({_COUNTS})""")

MATCH_MEASURES = with_model_ctes(f"""
    SELECT season, count(*) AS total_matches, avg(win_by_runs) AS average_win_by_runs,
        avg(win_by_wickets) AS average_win_by_wickets,
        count(*) FILTER (toss_winner = match_winner) AS toss_wins_by_winner,
        toss_wins_by_winner / total_matches AS toss_advantage,
        coalesce(sum(match_runs) / sum(match_balls), 0) AS runs_per_delivery,
        count(*) FILTER (match_runs >= 350) AS high_scoring_matches
    FROM {MATCHES_WITH_TOTALS} GROUP BY season""")
