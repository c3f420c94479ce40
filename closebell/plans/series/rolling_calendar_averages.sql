SELECT ticker, date, count(*) OVER last_7 AS bars_7, count(*) OVER last_30 AS bars_30,
    avg(close) OVER last_7 AS avg_close_7, avg(close) OVER last_30 AS avg_close_30,
    avg(volume) FILTER (volume >= 0) OVER last_7 AS avg_volume_7,
    avg(volume) FILTER (volume >= 0) OVER last_30 AS avg_volume_30
FROM daily_bars
WINDOW last_7 AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 6 DAYS PRECEDING),
    last_30 AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 29 DAYS PRECEDING)
