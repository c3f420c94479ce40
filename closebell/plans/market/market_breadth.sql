WITH averaged AS (
    SELECT *, avg(close) OVER (PARTITION BY ticker ORDER BY date ROWS 29 PRECEDING) AS avg_30 FROM bar_series
),
counts AS (
    SELECT date, count(*) AS tickers, count(*) FILTER (close > prior_close) AS advancers,
        count(*) FILTER (close < prior_close) AS decliners, count(*) FILTER (close = prior_close) AS unchanged,
        count(*) FILTER (bar_number >= 30 AND close - avg_30 > 1e-9 * avg_30) AS above_avg_30
    FROM averaged
    GROUP BY date
)
SELECT *, sum(advancers - decliners) OVER (ORDER BY date)::BIGINT AS advance_decline_line FROM counts
