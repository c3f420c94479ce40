SELECT bar.ticker, bar.date, bar.open, bar.close, bar.high, bar.low, bar.volume, bar.vwap, bar.transactions,
    if(count(fact.ticker) = 0, 'insert', 'update') AS action, count(fact.ticker) AS rows_replaced
FROM closing_versions AS bar SEMI JOIN dim_ticker USING (ticker) LEFT JOIN fact_daily_price AS fact USING (ticker, date)
GROUP BY ALL
HAVING count(fact.ticker) <> 1 OR bool_or(
    (bar.open, bar.close, bar.high, bar.low, bar.volume, bar.vwap, bar.transactions)
    IS DISTINCT FROM (fact.open, fact.close, fact.high, fact.low, fact.volume, fact.vwap, fact.transactions)
)
