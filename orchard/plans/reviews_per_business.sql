-- Current reviews per business id, null and empty ids included.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)
SELECT business_id, count(*) AS n_review FROM cur GROUP BY business_id
