WITH facts AS (
    SELECT *, count(*) OVER (PARTITION BY ticker, date) AS copies
    FROM fact_daily_price
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC, vwap DESC, transactions DESC
    ) = 1
),
listed AS (
    SELECT * FROM stg_tickers
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY last_updated_utc DESC, market DESC, type DESC) = 1
)
SELECT ticker, date, open, close, high, low, volume, vwap, transactions,
    if(stored.ticker IS NULL, lower(listed.market), stored.market) AS market,
    if(stored.ticker IS NULL, lower(listed.type), stored.type) AS type,
    year(date)::INT AS year, month(date)::INT AS month, weekofyear(date)::INT AS weekyear,
    strftime(date, '%a') AS weekday, day(date)::INT AS day, copies, stored.ticker IS NULL AS ticker_added
FROM facts LEFT JOIN stored_tickers AS stored USING (ticker) LEFT JOIN listed USING (ticker)
