WITH source_keys AS (
    SELECT 'dim_ticker' AS target, count(*) AS copies, ticker IS NULL AS is_null,
        ticker IN (SELECT ticker FROM stored_tickers) AS present, true AS known
    FROM stg_tickers GROUP BY ticker
    UNION ALL
    SELECT 'dim_date', count(*), date IS NULL, date IN (SELECT date FROM trading_days), true
    FROM staged_rows GROUP BY date
    UNION ALL
    SELECT 'fact_daily_price', count(*), ticker IS NULL OR date IS NULL, date IN (SELECT date FROM trading_days),
        ticker IN (SELECT ticker FROM known_tickers)
    FROM staged_rows GROUP BY ticker, timestamp, date
)
SELECT target, coalesce(sum(copies), 0)::BIGINT AS rows_read,
    coalesce(sum(copies) FILTER (is_null), 0)::BIGINT AS null_keys,
    coalesce(sum(copies - 1) FILTER (NOT is_null), 0)::BIGINT AS duplicates,
    count(*) FILTER (NOT is_null AND present) AS already_present,
    count(*) FILTER (NOT is_null AND NOT present AND NOT known) AS rejected,
    count(*) FILTER (NOT is_null AND NOT present AND known) AS loaded
FROM (VALUES ('dim_ticker'), ('dim_date'), ('fact_daily_price')) AS targets (target)
LEFT JOIN source_keys USING (target)
GROUP BY target
