WITH winners AS (
    SELECT ticker, date, open, close, high, low, volume, vwap, transactions
    FROM closing_versions SEMI JOIN dim_ticker USING (ticker)
),
refreshed AS (
    FROM winners UNION ALL FROM fact_daily_price ANTI JOIN winners USING (ticker, date)
),
changed AS (
    (FROM refreshed EXCEPT ALL FROM fact_daily_price) UNION (FROM fact_daily_price EXCEPT ALL FROM refreshed)
)
SELECT *, date IN (SELECT date FROM changed) AS rewritten FROM refreshed
