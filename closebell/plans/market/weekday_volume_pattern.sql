SELECT market, type, strftime(date, '%a') AS weekday, count(*) AS bars, avg(volume) AS mean_volume,
    median(volume) AS median_volume,
    sum(volume) / nullif(sum(sum(volume)) OVER (PARTITION BY market, type), 0) AS volume_share
FROM daily_bars JOIN segments USING (ticker)
WHERE volume >= 0
GROUP BY market, type, weekday
