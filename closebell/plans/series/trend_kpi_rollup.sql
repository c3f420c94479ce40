WITH periods AS (
    SELECT *, unnest(['week', 'month', 'year', 'all']) AS level,
        unnest([strftime(date, '%G-W%V'), strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
    FROM bar_series
)
SELECT ticker, level, period, count(*) AS days, arg_min(close, date) AS first_close, arg_max(close, date) AS last_close,
    100 * (last_close - first_close) / first_close AS return_pct, avg(close) AS avg_close,
    count(*) FILTER (close > prior_close) AS up_days, count(*) FILTER (close < prior_close) AS down_days
FROM periods
GROUP BY ticker, level, period
