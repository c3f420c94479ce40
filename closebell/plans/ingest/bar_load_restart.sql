SELECT date, count(*) FILTER (NOT added) AS rows_before, count(*) FILTER (added) AS rows_added, count(*) AS rows_after
FROM (SELECT date, false AS added FROM staged_rows UNION ALL SELECT date, true FROM unstaged_bars)
WHERE date IS NOT NULL
GROUP BY date
