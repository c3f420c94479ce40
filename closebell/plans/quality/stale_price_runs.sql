WITH numbered AS (
    SELECT *,
        bar_number - row_number() OVER (PARTITION BY ticker, close ORDER BY date) AS run,
        max(date) OVER (PARTITION BY ticker) AS last_date
    FROM bar_series
)
SELECT ticker, min(date) AS start_date, max(date) AS end_date, close, count(*) AS bars,
    count(*) FILTER (volume > 0) AS traded_bars, end_date = max(last_date) AS ongoing
FROM numbered
GROUP BY ticker, close, run
HAVING bars >= 5
