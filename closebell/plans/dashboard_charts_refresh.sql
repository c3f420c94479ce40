SELECT 'close_trend' AS chart, count(*) AS row_count FROM daily_bars
UNION ALL
SELECT 'daily_price_range', count(*) FROM daily_bars WHERE low > 0 AND high >= low
UNION ALL
SELECT 'latest_vs_prior_close', count(DISTINCT ticker)
FROM daily_bars
WHERE date IN (SELECT DISTINCT date FROM daily_bars ORDER BY date DESC LIMIT 2)
UNION ALL
SELECT 'market_volume_trend', count(DISTINCT date) FROM daily_bars
UNION ALL
SELECT 'ticker_volume_movement', count(*) FROM daily_bars WHERE volume >= 0
UNION ALL
SELECT 'rolling_close_averages', count(*) FROM daily_bars
UNION ALL
SELECT 'trend_kpi_rollup', count(DISTINCT (ticker, period))
FROM (SELECT ticker, unnest([strftime(date, '%G-W%V'), strftime(date, '%Y-%m'), strftime(date, '%Y'), 'all']) AS period
    FROM daily_bars)
