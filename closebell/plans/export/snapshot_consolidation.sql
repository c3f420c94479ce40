SELECT date_trunc('month', date)::DATE AS month,
    max(date) < (SELECT max(date) FROM fact_daily_price) AS consolidated,
    count(DISTINCT date) AS days, count(DISTINCT ticker) AS tickers, count(*) AS fact_rows,
    count(DISTINCT (ticker, date, open, close, high, low, volume, vwap, transactions)) AS distinct_rows,
    sum(volume) AS volume
FROM fact_daily_price
GROUP BY 1
