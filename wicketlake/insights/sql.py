"""DuckDB reference SQL that computes exact values for testing the estimates and forecasts."""

from wicketlake.models.sql import with_model_ctes, text
from wicketlake.reports.sql import MATCHES_WITH_TOTALS

DECIDED_MATCHES = with_model_ctes("""
    SELECT match_winner AS winner, if(match_winner = team_1, team_2, team_1) AS loser
    FROM fact_matches WHERE team_1 <> team_2 AND match_winner IN (team_1, team_2)""")

REGISTRY_LINKS = with_model_ctes(f"""
    SELECT DISTINCT nullif(trim(name, ' '), '') AS player_name, {text("id")} AS registry_id
    FROM (
        SELECT unnest(json_keys(info, '$.registry.people')) AS name,
            unnest(json_extract(info, '$.registry.people.*')) AS id
        FROM current_documents)
    WHERE player_name IS NOT NULL AND registry_id IS NOT NULL""")

EXACT_SEASON_DISTINCT_COUNTS = with_model_ctes("""
    SELECT season, count(*) AS deliveries, count(DISTINCT batter) AS batters,
        count(DISTINCT bowler) AS bowlers, count(DISTINCT (batter, bowler)) AS pairings
    FROM fact_deliveries JOIN fact_matches USING (match_id)
    GROUP BY ROLLUP (season) HAVING season IS NOT NULL OR grouping(season) = 1""")

MATCH_TOTALS_BY_SEASON = with_model_ctes(f"""
    SELECT season, list(match_runs) AS totals FROM {MATCHES_WITH_TOTALS}
    WHERE match_balls > 0 GROUP BY season""")

CHASE_STATES = with_model_ctes("""
    WITH chase AS (FROM regular_balls WHERE innings_number = 1)
    SELECT match_date, match_id, over_number,
        (target - coalesce(sum(runs) OVER earlier, 0))::BIGINT AS runs_needed,
        coalesce(sum(wickets) OVER earlier, 0)::BIGINT AS wickets_lost,
        (batting_team = match_winner) IS TRUE AS chase_won
    FROM (
        SELECT match_id, batting_team, over_number, sum(total_runs) AS runs,
            sum(is_wicket) AS wickets
        FROM chase GROUP BY ALL)
    JOIN (
        SELECT match_id, sum(total_runs) + 1 AS target FROM regular_balls
        WHERE innings_number = 0 GROUP BY ALL
    ) USING (match_id)
    JOIN fact_matches USING (match_id)
    WHERE match_date IS NOT NULL AND result_type = 'win' AND result_method IS NULL
    WINDOW earlier AS (
        PARTITION BY match_id ORDER BY over_number
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)""")

FIRST_INNINGS_AT_TEN_OVERS = with_model_ctes("""
    SELECT match_date, match_id,
        sum(if(over_number < 10, total_runs, 0))::BIGINT AS runs_at_ten,
        sum(if(over_number < 10, is_wicket, 0))::BIGINT AS wickets_at_ten,
        sum(total_runs)::BIGINT AS final_runs
    FROM regular_balls JOIN fact_matches USING (match_id)
    WHERE innings_number = 0 AND match_date IS NOT NULL AND result_type <> 'no result'
    GROUP BY ALL HAVING max(over_number) >= 10""")

PLAYER_MEANS = with_model_ctes("""
    SELECT player_name, count(*) AS matches, avg(runs_scored) AS mean_runs,
        avg(balls_faced) AS mean_balls_faced, avg(wickets) AS mean_wickets,
        avg(balls_bowled) AS mean_balls_bowled
    FROM fact_player_performance GROUP BY ALL HAVING count(*) >= 3""")
