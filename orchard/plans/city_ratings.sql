-- Review-weighted mean stars per cleaned city, ranked best first.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
rated AS (SELECT business_id, stars FROM cur WHERE stars BETWEEN 1 AND 5),
dir AS (
  SELECT business_id, regexp_replace(city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS city
  FROM business_records),
m AS (
  SELECT d.city, sum(r.stars) / count(*) AS stars
  FROM rated r JOIN dir d ON r.business_id = d.business_id
  WHERE d.city IS NOT NULL AND d.city <> ''
  GROUP BY d.city)
SELECT CAST(row_number() OVER (ORDER BY stars DESC, city) AS INTEGER) AS rank, city, stars
FROM m
