"""DuckDB reference SQL for verifying the Spark ledger reconciliation job."""

RAW_ROWS = """(
    SELECT 'matches' AS dataset, * FROM raw_matches
    UNION ALL SELECT 'deliveries', * FROM raw_deliveries
    UNION ALL SELECT 'players', * FROM raw_players
    UNION ALL SELECT 'teams', * FROM raw_teams)"""

LEDGER_RECONCILIATION = f"""
    SELECT dataset, file_hash, record_count AS ledger_count, coalesce(found, 0) AS raw_rows,
        CASE WHEN load_status IS NULL THEN 'not_in_ledger'
            WHEN record_count = raw_rows THEN 'ok'
            WHEN raw_rows = 0 THEN 'no_rows'
            ELSE 'count_differs' END AS status
    FROM (SELECT dataset_name AS dataset, * FROM ingestion_metadata)
    FULL JOIN (SELECT dataset, file_hash, count(*) AS found FROM {RAW_ROWS} GROUP BY ALL)
    USING (dataset, file_hash)"""
