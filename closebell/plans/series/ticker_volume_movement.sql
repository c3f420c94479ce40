SELECT ticker, date, volume, volume - lag(volume) OVER earlier AS change, avg(volume) OVER earlier AS usual_volume,
    volume / nullif(avg(volume) OVER earlier, 0) AS relative_volume,
    count(*) OVER earlier = 30 AND volume > 2 * avg(volume) OVER earlier AS spike
FROM daily_bars
WHERE volume >= 0
WINDOW earlier AS (PARTITION BY ticker ORDER BY date ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
