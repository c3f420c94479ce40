SELECT ticker, market, type, date AS last_date, close, volume, prior_close,
    100 * (close - prior_close) / prior_close AS pct_change,
    avg(close) OVER last_7 AS avg_close_7, avg(close) OVER last_30 AS avg_close_30,
    max(high) OVER last_30 AS high_30, min(low) OVER last_30 AS low_30, avg(volume) OVER last_30 AS avg_volume_30
FROM bar_series JOIN segments USING (ticker)
WINDOW last_7 AS (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING),
    last_30 AS (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING)
QUALIFY date = max(date) OVER (PARTITION BY ticker)
