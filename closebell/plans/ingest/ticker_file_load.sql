SELECT * EXCLUDE (file_name, landed_at, named_day, recency)
FROM landed_listings ANTI JOIN stg_tickers USING (ticker)
WHERE file_name NOT IN (SELECT filename FROM loaded_files)
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY recency) = 1
