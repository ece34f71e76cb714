-- Per review year: rows with a well-formed date, and those landing over 24 hours later.
SELECT CAST(substr(date, 1, 4) AS INTEGER) AS year, count(*) AS n_rows,
       count(*) FILTER (WHERE epoch_us(loaded_at) - epoch_us(CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC') > 86400000000) AS n_late
FROM review_records WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(date, 1, 4) <> '0000' AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)
GROUP BY 1
