-- Sum, count and mean of valid stars per business over current reviews.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)
SELECT business_id, sum(stars) AS total, count(*) AS n, sum(stars) / count(*) AS mean
FROM cur WHERE stars BETWEEN 1 AND 5 GROUP BY business_id
