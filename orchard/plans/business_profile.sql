-- Per reviewed business: reviews, mean valid stars, five-star share, agreed city and directory stars.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
dir AS (
  SELECT business_id, nullif(regexp_replace(city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS city, stars FROM business_records),
d AS (SELECT business_id,
             CASE WHEN count(*) FILTER (WHERE city IS NULL) = 0 AND min(city) = max(city) THEN min(city) END AS city,
             CASE WHEN count(*) FILTER (WHERE stars IS NULL) = 0 AND min(stars) = max(stars) THEN min(stars) END AS directory_stars
      FROM dir GROUP BY business_id),
b AS (SELECT business_id, count(*) AS n_review, avg(stars) FILTER (WHERE stars BETWEEN 1 AND 5) AS mean_stars,
             count(*) FILTER (WHERE stars = 5.0) / nullif(count(*) FILTER (WHERE stars BETWEEN 1 AND 5), 0) AS five_star_share
      FROM cur WHERE business_id IS NOT NULL GROUP BY business_id)
SELECT b.business_id, b.n_review, b.mean_stars, b.five_star_share, d.city, d.directory_stars
FROM b LEFT JOIN d USING (business_id)
