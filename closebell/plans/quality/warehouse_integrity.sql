WITH problems (problem, subject, row_count) AS (
    SELECT 'null_key', 'dim_ticker', count(*) FROM dim_ticker WHERE ticker IS NULL
    UNION ALL
    SELECT 'null_key', 'dim_date', count(*) FROM dim_date WHERE date IS NULL
    UNION ALL
    SELECT 'repeated_ticker', ticker, count(*) FROM dim_ticker GROUP BY ticker HAVING count(ticker) > 1
    UNION ALL
    SELECT 'repeated_date', date::VARCHAR, count(*) FROM dim_date GROUP BY date HAVING count(date) > 1
    UNION ALL
    SELECT 'orphan_ticker', ticker, count(*) FROM fact_daily_price ANTI JOIN dim_ticker USING (ticker) GROUP BY ticker
    UNION ALL
    SELECT 'orphan_date', date::VARCHAR, count(*) FROM fact_daily_price ANTI JOIN dim_date USING (date) GROUP BY date
    UNION ALL
    SELECT 'date_without_facts', date::VARCHAR, count(date)
    FROM dim_date ANTI JOIN fact_daily_price USING (date) GROUP BY date
    UNION ALL
    SELECT 'surplus_facts', ticker, count(*) - count(DISTINCT date) FROM fact_daily_price GROUP BY ticker
)
SELECT * FROM problems WHERE row_count > 0
