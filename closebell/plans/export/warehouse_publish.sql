SELECT 'fact_daily_price' AS dataset, count(*) AS row_count, count(DISTINCT fact_daily_price) AS distinct_rows,
    count(DISTINCT ticker) AS tickers, min(date) AS first_date, max(date) AS last_date
FROM fact_daily_price
UNION ALL
SELECT 'dim_ticker', count(*), count(DISTINCT dim_ticker), count(DISTINCT ticker), NULL, NULL FROM dim_ticker
UNION ALL
SELECT 'dim_date', count(*), count(DISTINCT dim_date), NULL, min(date), max(date) FROM dim_date
