SELECT ticker, date, open, high, low, close, volume, lag(date) OVER (PARTITION BY ticker ORDER BY date) AS prior_date,
    prior_close, close - prior_close AS change, 100 * (close - prior_close) / prior_close AS pct_change
FROM bar_series
