WITH days AS (
    SELECT unnest(generate_series(min(ingestion_date), DATE '2026-02-16', INTERVAL 1 DAY))::DATE AS date
    FROM loaded_days
)
SELECT date, count(file_name) AS files, coalesce(sum(results_count), 0)::BIGINT AS results_count,
    if(count(file_name) > 0, 'backfilled', 'no_data') AS state
FROM days LEFT JOIN trading_day_files ON trade_date = date
WHERE isodow(date) <= 5 AND date NOT IN (SELECT ingestion_date FROM loaded_days)
GROUP BY date
