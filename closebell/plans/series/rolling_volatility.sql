SELECT ticker, date, daily_return,
    CASE WHEN count(*) OVER last_7 = 7 THEN stddev_samp(daily_return) OVER last_7 END AS volatility_7,
    CASE WHEN count(*) OVER last_30 = 30 THEN stddev_samp(daily_return) OVER last_30 END AS volatility_30
FROM bar_series
WHERE bar_number > 1
WINDOW last_7 AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING),
    last_30 AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
