WITH checks AS (
    SELECT date,
        open IS NULL OR close IS NULL OR high IS NULL OR low IS NULL AS missing,
        open <= 0 OR close <= 0 OR high <= 0 OR low <= 0 AS nonpositive,
        high < low AS inverted,
        high >= low AND (
            open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high OR vwap NOT BETWEEN low AND high
        ) AS outside,
        volume IS NULL OR volume < 0 AS untraded
    FROM staged_rows
    WHERE date IS NOT NULL
)
SELECT date, count(*) AS checked, count(*) FILTER (missing) AS missing_price,
    count(*) FILTER (nonpositive) AS nonpositive_price, count(*) FILTER (inverted) AS high_below_low,
    count(*) FILTER (outside) AS outside_range, count(*) FILTER (untraded) AS bad_volume,
    count(*) FILTER (missing OR nonpositive OR inverted OR outside OR untraded) AS failed
FROM checks
GROUP BY date
