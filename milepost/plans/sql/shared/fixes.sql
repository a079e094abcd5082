-- Located pings, one per vehicle and instant. NaN needs its own test, because Parquet statistics
-- ignore it and let DuckDB skip a range filter.
SELECT * FROM pings
WHERE ping_time IS NOT NULL AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
    AND isfinite(latitude + longitude)
QUALIFY row_number() OVER (PARTITION BY vin, ping_time ORDER BY journal_no) = 1
