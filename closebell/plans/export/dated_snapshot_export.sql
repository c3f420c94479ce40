SELECT DATE '2026-02-17' AS load_date, date::VARCHAR AS date, year, month, weekyear, weekday, day,
    count(ticker) AS fact_rows, sum(volume) AS volume
FROM new_dates LEFT JOIN new_facts USING (date)
GROUP BY ALL
