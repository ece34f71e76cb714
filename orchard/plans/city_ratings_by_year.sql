-- Review-weighted mean stars per cleaned city and review year.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
dir AS (
  SELECT business_id, nullif(regexp_replace(city, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '') AS city FROM business_records)
SELECT d.city, CAST(substr(c.date, 1, 4) AS INTEGER) AS year, sum(c.stars) / count(*) AS stars, count(*) AS n
FROM cur c JOIN dir d USING (business_id)
WHERE c.stars BETWEEN 1 AND 5 AND (regexp_full_match(c.date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(c.date, 1, 4) <> '0000' AND try_strptime(c.date, '%Y-%m-%d %H:%M:%S') IS NOT NULL) AND d.city IS NOT NULL
GROUP BY 1, 2
