WITH totals AS (
    SELECT date, count(*) AS tickers, sum(if(volume > 0, volume, 0)) AS volume FROM daily_bars GROUP BY date
)
SELECT *, volume - lag(volume) OVER (ORDER BY date) AS change,
    100 * change / nullif(lag(volume) OVER (ORDER BY date), 0) AS pct_change,
    avg(volume) OVER (ORDER BY date ROWS 6 PRECEDING) AS avg_volume_7,
    avg(volume) OVER (ORDER BY date ROWS 29 PRECEDING) AS avg_volume_30
FROM totals
