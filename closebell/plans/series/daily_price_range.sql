WITH sound AS (
    SELECT *, lag(close) OVER (PARTITION BY ticker ORDER BY date) AS prior_close
    FROM daily_bars
    WHERE low > 0 AND high >= low
)
SELECT ticker, date, high, low, high - low AS price_range, 100 * (high - low) / low AS range_pct,
    if(prior_close IS NULL, high - low, greatest(high, prior_close) - least(low, prior_close)) AS true_range,
    avg(true_range) OVER (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING) AS avg_true_range_7
FROM sound
