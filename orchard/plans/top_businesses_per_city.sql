-- Each citys three most-reviewed businesses.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
dir AS (
  SELECT business_id, nullif(regexp_replace(city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS city FROM business_records),
cities AS (SELECT DISTINCT business_id, city FROM dir WHERE city IS NOT NULL),
counts AS (SELECT business_id, count(*) AS n_review FROM cur GROUP BY business_id)
SELECT city, CAST(rank AS INTEGER) AS rank, business_id, n_review FROM (
  SELECT c.city, n.business_id, n.n_review,
         row_number() OVER (PARTITION BY c.city ORDER BY n.n_review DESC, n.business_id) AS rank
  FROM counts n JOIN cities c USING (business_id))
WHERE rank <= 3
