-- Per reviewer: reviews, distinct businesses, mean valid stars, first and last well-formed time.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)
SELECT user_id, count(*) AS n_review,
       count(DISTINCT business_id) + max(CASE WHEN business_id IS NULL THEN 1 ELSE 0 END) AS n_business,
       avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS mean_stars,
       min(date) FILTER (WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(date, 1, 4) <> '0000' AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS first_date,
       max(date) FILTER (WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(date, 1, 4) <> '0000' AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL)) AS last_date
FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
