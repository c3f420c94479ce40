WITH dated AS (
    SELECT *, (SELECT max(date) FROM daily_bars) AS latest_date,
        (SELECT DISTINCT date FROM daily_bars ORDER BY date DESC LIMIT 1 OFFSET 1) AS prior_date
    FROM daily_bars
)
SELECT ticker, latest_date, prior_date, max(close) FILTER (date = latest_date) AS latest_close,
    max(close) FILTER (date = prior_date) AS prior_close, latest_close - prior_close AS change,
    100 * (latest_close - prior_close) / prior_close AS pct_change
FROM dated
WHERE date IN (latest_date, prior_date)
GROUP BY ticker, latest_date, prior_date
