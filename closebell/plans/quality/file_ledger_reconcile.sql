SELECT coalesce(file_name, filename) AS file_name,
    CASE WHEN filename IS NULL THEN 'pending' WHEN body IS NULL THEN 'gone' ELSE 'loaded' END AS state,
    count(filename) AS ledger_entries, landed_at, strlen(body) AS size_bytes
FROM (FROM ticker_files WHERE suffix(file_name, '.json')) FULL JOIN loaded_files ON file_name = filename
GROUP BY ALL
