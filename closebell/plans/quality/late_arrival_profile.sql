WITH bars AS (
    SELECT date, (timezone('UTC', min(loaded_at))::DATE - date)::INT AS delay
    FROM keyed_rows
    GROUP BY ticker, timestamp, date
)
SELECT date, count(*) AS bars, count(*) FILTER (delay > 1) AS late_bars, avg(delay) AS mean_delay,
    max(delay) AS max_delay, list_sort(list(delay))[(99 * count(*) + 99) // 100] AS p99_delay
FROM bars
GROUP BY date
