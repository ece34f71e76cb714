-- Distinct user and business ids among current reviews; null is one value.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)
SELECT count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n_user,
       count(DISTINCT business_id) + max(CASE WHEN business_id IS NULL THEN 1 ELSE 0 END) AS n_business
FROM cur
