WITH listed AS (
    SELECT named_day, ticker, (name, primary_exchange, active, lower(market), lower(type)) AS tracked
    FROM landed_listings
    WHERE named_day IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY named_day, ticker ORDER BY recency) = 1
),
pulls AS (
    SELECT named_day AS pull_date, lag(named_day) OVER (ORDER BY named_day) AS prior_date
    FROM (SELECT DISTINCT named_day FROM listed)
    QUALIFY prior_date IS NOT NULL
)
SELECT pull_date, prior_date, ticker,
    CASE WHEN older.named_day IS NULL THEN 'added' WHEN newer.named_day IS NULL THEN 'removed'
        ELSE 'changed' END AS change
FROM (FROM pulls JOIN listed ON named_day = pull_date) AS newer
FULL JOIN (FROM pulls JOIN listed ON named_day = prior_date) AS older USING (pull_date, prior_date, ticker)
WHERE newer.tracked IS DISTINCT FROM older.tracked
