"""DuckDB reference queries for the expected streaming results once all input is processed."""

from wicketlake.ingest.sql import RAW_ROWS
from wicketlake.models.sql import with_model_ctes
from wicketlake.reports.sql import TEAM_WINS_BY_SEASON

STREAM_CURRENT_MATCHES = with_model_ctes("""
    SELECT match_id, source_revision, season, match_date, venue, team_1, team_2, result_type,
        match_winner, file_hash, loaded_at
    FROM int_match_results
    JOIN (SELECT match_id, source_revision FROM current_documents) USING (match_id)""")

STREAM_TEAM_STANDINGS = TEAM_WINS_BY_SEASON

STREAM_INNINGS_SCORES = with_model_ctes("""
    SELECT match_id, innings_number, count(*) AS deliveries, sum(total_runs)::BIGINT AS runs,
        count(nullif(wicket_kind, 'retired hurt')) AS wickets, max(over_number) AS last_over,
        max(loaded_at) AS updated_at
    FROM feed_balls GROUP BY ALL""")

STREAM_LOAD_MONITOR = f"""
    SELECT dataset, make_timestamp(epoch_us(loaded_at))::DATE AS load_date, count(*) AS records,
        count(DISTINCT file_hash) AS files, max(loaded_at) AS latest_loaded_at
    FROM {RAW_ROWS} GROUP BY ALL"""
