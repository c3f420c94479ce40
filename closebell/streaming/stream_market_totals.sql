SELECT date, sum(bars)::BIGINT AS bars, count(*) AS tickers, sum(volume) AS volume
FROM (
    SELECT date, ticker, count(DISTINCT timestamp) AS bars, max(if(volume > 0, volume, 0)) AS volume
    FROM keyed_rows
    GROUP BY ALL
)
GROUP BY date
