-- Per UTC landing day, the five businesses with the most first arrivals.
WITH first AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at) = 1),
c AS (
  SELECT CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) AS load_day, business_id, count(*) AS n_review
  FROM first WHERE business_id IS NOT NULL GROUP BY 1, 2)
SELECT load_day, CAST(rank AS INTEGER) AS rank, business_id, n_review FROM (
  SELECT *, row_number() OVER (PARTITION BY load_day ORDER BY n_review DESC, business_id) AS rank FROM c)
WHERE rank <= 5
