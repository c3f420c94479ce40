WITH averages AS (
    SELECT ticker, date, close,
        avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 6 PRECEDING) AS avg_7,
        avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING) AS avg_30
    FROM bar_series
    QUALIFY bar_number >= 30
),
sides AS (
    SELECT *, CASE WHEN abs(avg_7 - avg_30) > 1e-9 * avg_30 THEN if(avg_7 > avg_30, 'up', 'down') END AS direction
    FROM averages
)
SELECT ticker, date, direction, close, avg_7, avg_30
FROM sides
QUALIFY direction <> lag(direction IGNORE NULLS) OVER (PARTITION BY ticker ORDER BY date)
