-- Star histogram (1 to 5) per city over whole-star reviews.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
dir AS (
  SELECT business_id, nullif(regexp_replace(city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS city FROM business_records),
m AS (SELECT d.city, CAST(c.stars AS INTEGER) AS stars FROM cur c JOIN dir d USING (business_id)
      WHERE c.stars IN (1.0, 2.0, 3.0, 4.0, 5.0) AND d.city IS NOT NULL),
grid AS (SELECT city, unnest([1, 2, 3, 4, 5]) AS stars, count(*) AS city_n FROM m GROUP BY city)
SELECT g.city, CAST(g.stars AS INTEGER) AS stars, count(m.stars) AS n, count(m.stars) / g.city_n AS share
FROM grid g LEFT JOIN m ON m.city = g.city AND m.stars = g.stars
GROUP BY g.city, g.stars, g.city_n
