SELECT year, month, market, type, count(*) AS fact_rows, count(DISTINCT ticker) AS tickers,
    count(DISTINCT date) AS trading_days, max(high) AS high, min(low) AS low
FROM fact_daily_price JOIN (SELECT DISTINCT * FROM dim_date) USING (date) JOIN segments USING (ticker)
GROUP BY ALL
