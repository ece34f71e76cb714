-- Monthly volume and mean valid stars of current reviews with a well-formed date.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)
SELECT substr(date, 1, 7) AS month, count(*) AS n_review,
       count(*) FILTER (WHERE stars BETWEEN 1 AND 5) AS n_rated,
       avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS mean_stars
FROM cur WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(date, 1, 4) <> '0000' AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) GROUP BY 1
