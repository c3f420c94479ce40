SELECT * EXCLUDE (landed_at), CASE WHEN ticker IS NOT NULL AND timestamp IS NOT NULL
    THEN row_number() OVER (PARTITION BY ticker, timestamp ORDER BY landed_at, file_name, position)
END AS delivery
FROM landed_bars
