WITH days AS (
    SELECT market, type, date, count(*) AS members, 1 + avg(daily_return) AS growth
    FROM bar_series JOIN segments USING (ticker)
    WHERE bar_number > 1
    GROUP BY ALL
)
SELECT *, 100 * product(growth) OVER (PARTITION BY market, type ORDER BY date) AS index_level FROM days
