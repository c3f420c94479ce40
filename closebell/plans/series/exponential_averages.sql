WITH RECURSIVE smoothed AS (
    SELECT ticker, date, close, close AS ema_7, close AS ema_30, bar_number FROM bar_series WHERE bar_number = 1
    UNION ALL
    SELECT bar.ticker, bar.date, bar.close, 2 / 8 * bar.close + (1 - 2 / 8) * ema_7,
        2 / 31 * bar.close + (1 - 2 / 31) * ema_30, bar.bar_number
    FROM smoothed JOIN bar_series AS bar ON bar.ticker = smoothed.ticker AND bar.bar_number = smoothed.bar_number + 1
)
SELECT * EXCLUDE (bar_number) FROM smoothed
