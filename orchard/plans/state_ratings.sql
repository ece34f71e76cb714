-- Review-weighted mean stars per state, ranked.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
dir AS (SELECT business_id, nullif(regexp_replace(state, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS state FROM business_records),
m AS (SELECT d.state, sum(c.stars) / count(*) AS stars, count(*) AS n
      FROM cur c JOIN dir d USING (business_id)
      WHERE c.stars BETWEEN 1 AND 5 AND d.state IS NOT NULL GROUP BY d.state)
SELECT CAST(row_number() OVER (ORDER BY stars DESC, state) AS INTEGER) AS rank, state, stars, n FROM m
