WITH stored AS (
    SELECT * FROM fact_daily_price
    QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY volume DESC, close DESC) = 1
),
pairs AS (
    SELECT date, staged.ticker IS NOT NULL AS is_staged, stored.ticker IS NOT NULL AS is_stored,
        staged.close IS NOT DISTINCT FROM stored.close AND staged.volume IS NOT DISTINCT FROM stored.volume AS agree
    FROM closing_versions AS staged FULL JOIN stored USING (ticker, date)
)
SELECT date, count(*) FILTER (is_staged AND is_stored AND agree) AS matching,
    count(*) FILTER (is_staged AND is_stored AND NOT agree) AS differing,
    count(*) FILTER (NOT is_stored) AS staged_only, count(*) FILTER (NOT is_staged) AS fact_only
FROM pairs SEMI JOIN trading_days USING (date)
GROUP BY date
HAVING bool_or(is_staged)
