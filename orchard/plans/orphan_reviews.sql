-- Current reviews per business id missing from the directory.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)
SELECT business_id, count(*) AS n_reviews FROM cur
WHERE business_id IS NULL OR business_id NOT IN (SELECT business_id FROM business_records WHERE business_id IS NOT NULL)
GROUP BY business_id
