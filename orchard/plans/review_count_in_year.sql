-- Current reviews whose date text contains the year 2018.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)
SELECT 2018 AS year, CAST(count(*) FILTER (WHERE contains(date, '2018')) AS BIGINT) AS n_review
FROM cur
