"""DuckDB reference queries for verifying the results of the Spark build and merge jobs."""

from wicketlake.models.sql import MODEL_SQL, with_model_ctes

BUILD_STAR_SCHEMA = with_model_ctes(
    " UNION ALL ".join(
        f"SELECT '{name}' AS table_name, count(*) AS row_count FROM {name}"
        for name in MODEL_SQL
        if name.startswith(("dim_", "fact_", "bridge_"))
    )
)

MERGE_CORRECTED_MATCHES = with_model_ctes("""
    SELECT match_id,
        CASE WHEN earlier_hash IS NULL THEN 'inserted'
            WHEN earlier_hash <> file_hash THEN 'updated'
            ELSE 'unchanged' END AS action,
        file_hash, match_winner, coalesce(balls, 0) AS deliveries,
        coalesce(players, 0) AS performances, coalesce(runs, 0)::BIGINT AS total_runs
    FROM int_match_results
    LEFT JOIN (
        SELECT DISTINCT ON (match_id) match_id, file_hash AS earlier_hash FROM match_copies
        WHERE epoch_us(loaded_at) < epoch_us(TIMESTAMP '2025-06-24')
        ORDER BY source_revision DESC NULLS LAST, loaded_at DESC, file_hash
    ) USING (match_id)
    LEFT JOIN (
        SELECT match_id, count(*) AS balls, sum(total_runs) AS runs
        FROM fact_deliveries GROUP BY ALL
    ) USING (match_id)
    LEFT JOIN (
        SELECT match_id, count(*) AS players FROM fact_player_performance GROUP BY ALL
    ) USING (match_id)""")
