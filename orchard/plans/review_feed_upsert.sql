-- Each review's latest delivery with its number of deliveries.
WITH r AS (
  SELECT *, count(*) OVER (PARTITION BY review_id) AS n_deliveries,
         row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) AS rn
  FROM review_records)
SELECT review_id, user_id, business_id, stars, useful, funny, cool, text, date, loaded_at, n_deliveries
FROM r WHERE rn = 1
