SELECT ticker, date, close, avg(close) OVER last_7 AS avg_7, avg(close) OVER last_30 AS avg_30,
    count(*) OVER last_7 AS bars_7, count(*) OVER last_30 AS bars_30
FROM daily_bars
WINDOW last_7 AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING),
    last_30 AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
