SELECT coalesce(market, 'ALL') AS market, coalesce(type, 'ALL') AS type, coalesce(month, 'ALL') AS month,
    count(*) AS bars, count(DISTINCT ticker) AS tickers, sum(volume) AS volume,
    sum(volume * coalesce(vwap, close)) AS turnover
FROM (SELECT *, strftime(date, '%Y-%m') AS month FROM daily_bars JOIN segments USING (ticker) WHERE volume > 0)
GROUP BY CUBE (market, type, month)
HAVING bars > 0
