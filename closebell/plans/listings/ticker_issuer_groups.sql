WITH RECURSIVE holders AS (
    SELECT DISTINCT ticker, min(ticker) OVER (PARTITION BY id_column, id) AS least_holder
    FROM stg_tickers UNPIVOT (id FOR id_column IN (cik, composite_figi, share_class_figi))
    WHERE ticker IS NOT NULL AND trim(id, ' ') <> ''
),
links (ticker, linked) AS (
    SELECT ticker, least_holder FROM holders UNION SELECT least_holder, ticker FROM holders
),
reached (origin, ticker) AS (
    SELECT ticker, ticker FROM latest_listings ANTI JOIN (FROM links WHERE linked < ticker) USING (ticker)
    UNION
    SELECT origin, linked FROM reached JOIN links USING (ticker) WHERE origin < linked
)
SELECT ticker, min(origin) AS group_ticker, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reached
GROUP BY ticker
