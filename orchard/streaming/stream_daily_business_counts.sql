-- Reviews per (business, review day), counting each review's first arrival
-- if it lands before the end of its day plus seven days.
WITH first AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at) = 1),
t AS (
  SELECT business_id, CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS DATE) AS day, loaded_at
  FROM first WHERE business_id IS NOT NULL AND (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(date, 1, 4) <> '0000' AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
SELECT business_id, day, count(*) AS n_review FROM t
WHERE loaded_at < (CAST(day AS TIMESTAMP) + INTERVAL 8 DAY) AT TIME ZONE 'UTC'
GROUP BY business_id, day
