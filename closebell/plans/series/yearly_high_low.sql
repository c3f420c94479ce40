SELECT ticker, date, close, max(close) OVER span AS high_52w, min(close) OVER span AS low_52w,
    (close - low_52w) / nullif(high_52w - low_52w, 0) AS range_position,
    coalesce(close > max(close) OVER past, false) AS new_high, coalesce(close < min(close) OVER past, false) AS new_low
FROM daily_bars
WINDOW span AS (PARTITION BY ticker ORDER BY date RANGE INTERVAL 364 DAYS PRECEDING),
    past AS (PARTITION BY ticker ORDER BY date RANGE BETWEEN INTERVAL 364 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)
