WITH moves AS (
    SELECT *, CASE WHEN close > prior_close THEN 'up' WHEN close < prior_close THEN 'down' END AS direction,
        bar_number - row_number() OVER (PARTITION BY ticker, direction ORDER BY date) AS streak,
        max(date) OVER (PARTITION BY ticker) AS last_date
    FROM bar_series
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, direction, count(*) AS bars,
    100 * (arg_max(close, date) - arg_min(prior_close, date)) / arg_min(prior_close, date) AS return_pct,
    max(date) = max(last_date) AS ongoing
FROM moves
WHERE direction IS NOT NULL
GROUP BY ticker, direction, streak
HAVING bars >= 3
