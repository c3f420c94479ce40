WITH closes AS (
    SELECT ticker, date, close FROM keyed_rows
    WHERE close > 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY timestamp DESC, loaded_at DESC, volume DESC, close DESC
    ) = 1
)
SELECT ticker, date AS last_date, close, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prior_close,
    100 * (close - prior_close) / prior_close AS pct_change,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING) AS avg_7,
    avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING) AS avg_30
FROM closes
QUALIFY date = max(date) OVER (PARTITION BY ticker)
