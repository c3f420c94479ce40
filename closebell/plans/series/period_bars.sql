SELECT ticker, grain, date_trunc(grain, date)::DATE AS period_start, count(*) AS days,
    first(open ORDER BY date) AS open, last(close ORDER BY date) AS close, max(high) AS high, min(low) AS low,
    max(high) - min(low) AS price_range, sum(volume) AS volume,
    sum(vwap * volume) FILTER (volume > 0) / sum(volume) FILTER (volume > 0 AND vwap IS NOT NULL) AS vwap,
    sum(transactions)::BIGINT AS transactions
FROM (SELECT *, unnest(['week', 'month']) AS grain FROM daily_bars)
GROUP BY ALL
