-- The ten businesses with the most current reviews.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, business_id NULLS LAST) AS INTEGER) AS rank,
       business_id, count(*) AS n_review
FROM cur GROUP BY business_id ORDER BY n_review DESC, business_id NULLS LAST LIMIT 10
