-- Relations that the jobs' SQL statements share. They restate the rules of bars.py and listings.py.
WITH
daily_bars AS (
    SELECT * FROM fact_daily_price
    WHERE close > 0
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date
        ORDER BY volume DESC, close DESC, open DESC, high DESC, low DESC, vwap DESC, transactions DESC
    ) = 1
),
bar_series AS (
    SELECT *,
        row_number() OVER days AS bar_number,
        lag(close) OVER days AS prior_close,
        close / lag(close) OVER days - 1 AS daily_return
    FROM daily_bars
    WINDOW days AS (PARTITION BY ticker ORDER BY date)
),
staged_rows AS (
    SELECT *, timezone('UTC', timestamp)::DATE AS date FROM stg_prices
),
keyed_rows AS (
    SELECT * FROM staged_rows WHERE ticker IS NOT NULL AND timestamp IS NOT NULL
),
latest_deliveries AS (
    SELECT * FROM keyed_rows
    QUALIFY row_number() OVER (
        PARTITION BY ticker, timestamp
        ORDER BY loaded_at DESC, volume DESC, close DESC, open DESC, high DESC, low DESC, vwap DESC, transactions DESC
    ) = 1
),
closing_versions AS (
    SELECT * FROM latest_deliveries QUALIFY timestamp = max(timestamp) OVER (PARTITION BY ticker, date)
),
listing_versions AS (
    SELECT * FROM stg_tickers
    WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, last_updated_utc
        ORDER BY name DESC, market DESC, locale DESC, primary_exchange DESC, type DESC, active DESC,
            currency_name DESC, cik DESC, composite_figi DESC, share_class_figi DESC
    ) = 1
),
latest_listings AS (
    SELECT * FROM listing_versions QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY last_updated_utc DESC) = 1
),
stored_tickers AS (
    SELECT * FROM dim_ticker
    WHERE ticker IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY market DESC, type DESC) = 1
),
segments AS (
    SELECT ticker, coalesce(lower(market), 'unknown') AS market, coalesce(lower(type), 'unknown') AS type
    FROM (SELECT DISTINCT ticker FROM fact_daily_price) LEFT JOIN stored_tickers USING (ticker)
),
known_tickers AS (
    SELECT ticker FROM stored_tickers UNION SELECT ticker FROM latest_listings
),
trading_days AS (
    SELECT DISTINCT date FROM dim_date WHERE date IS NOT NULL
),
new_dates AS (
    SELECT DISTINCT date, year(date)::INT AS year, month(date)::INT AS month, weekofyear(date)::INT AS weekyear,
        strftime(date, '%a') AS weekday, day(date)::INT AS day
    FROM staged_rows ANTI JOIN trading_days USING (date)
    WHERE date IS NOT NULL
),
new_facts AS (
    SELECT ticker, date, open, close, high, low, volume, vwap, transactions
    FROM latest_deliveries SEMI JOIN known_tickers USING (ticker) SEMI JOIN new_dates USING (date)
),
landed_files AS (
    SELECT *,
        CASE WHEN suffix(file_name, '.json') AND json_valid(body) AND regexp_matches(body, '^\s*\{')
            THEN body::JSON END AS document,
        try_cast(regexp_extract(file_name, '^' || name_prefix || '(\d{4}-\d\d-\d\d)', 1) AS DATE) AS named_day
    FROM (
        SELECT 'bars' AS feed, 'daily_agg_' AS name_prefix, * FROM bar_files
        UNION ALL BY NAME
        SELECT 'tickers' AS feed, 'tickers_' AS name_prefix, * FROM ticker_files
    )
),
landed_records AS (
    SELECT feed, file_name, landed_at, named_day,
        unnest(range(len(records)))::INT AS position, unnest(records) AS record
    FROM (SELECT *, json_extract(document, '$.results[*]') AS records FROM landed_files)
),
trading_day_files AS (
    SELECT named_day AS trade_date, file_name,
        try_cast((document -> 'resultsCount')::VARCHAR AS BIGINT) AS results_count
    FROM landed_files
    WHERE feed = 'bars' AND isodow(named_day) <= 5 AND named_day < DATE '2026-02-17' AND results_count > 0
),
-- The text of a JSON string keeps its quotes, so only JSON numbers survive these casts.
landed_bars AS (
    SELECT file_name, landed_at, position, record ->> 'T' AS ticker,
        try_cast((record -> 'v')::VARCHAR AS DOUBLE) AS volume,
        try_cast((record -> 'vw')::VARCHAR AS DOUBLE) AS vwap,
        try_cast((record -> 'o')::VARCHAR AS DOUBLE) AS open,
        try_cast((record -> 'c')::VARCHAR AS DOUBLE) AS close,
        try_cast((record -> 'h')::VARCHAR AS DOUBLE) AS high,
        try_cast((record -> 'l')::VARCHAR AS DOUBLE) AS low,
        to_timestamp(try_cast((record -> 't')::VARCHAR AS BIGINT) // 1000) AS timestamp,
        try_cast((record -> 'n')::VARCHAR AS BIGINT) AS transactions
    FROM landed_records
    WHERE feed = 'bars'
),
latest_landed_bars AS (
    SELECT * EXCLUDE (file_name, landed_at, position) FROM landed_bars
    WHERE ticker IS NOT NULL AND timestamp IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, timestamp
        ORDER BY landed_at DESC, volume DESC, close DESC, open DESC, high DESC, low DESC, vwap DESC, transactions DESC
    ) = 1
),
unstaged_bars AS (
    SELECT *, timezone('UTC', timestamp)::DATE AS date
    FROM latest_landed_bars ANTI JOIN stg_prices USING (ticker, timestamp)
),
landed_listings AS (
    SELECT *, rank() OVER (
        PARTITION BY ticker
        ORDER BY last_updated_utc DESC, name DESC, market DESC, locale DESC, primary_exchange DESC, type DESC,
            active DESC, currency_name DESC, cik DESC, composite_figi DESC, share_class_figi DESC
    ) AS recency
    FROM (
        SELECT file_name, landed_at, named_day, record ->> 'ticker' AS ticker, record ->> 'name' AS name,
            record ->> 'market' AS market, record ->> 'locale' AS locale,
            record ->> 'primary_exchange' AS primary_exchange, record ->> 'type' AS type,
            (record ->> 'active')::BOOLEAN AS active, record ->> 'currency_name' AS currency_name,
            record ->> 'cik' AS cik, record ->> 'composite_figi' AS composite_figi,
            record ->> 'share_class_figi' AS share_class_figi,
            CASE WHEN regexp_matches(record ->> 'last_updated_utc', 'T.*[Z+-]')
                THEN try_cast(record ->> 'last_updated_utc' AS TIMESTAMPTZ)
                ELSE timezone('UTC', try_cast(record ->> 'last_updated_utc' AS TIMESTAMP))
            END AS last_updated_utc
        FROM landed_records
        WHERE feed = 'tickers'
    )
    WHERE ticker IS NOT NULL
)
