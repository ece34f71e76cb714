-- Review-weighted mean stars per directory category.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
cats AS (SELECT DISTINCT rid, business_id, cat AS category FROM (
           SELECT row_number() OVER () AS rid, business_id,
                  unnest(list_transform(string_split(categories, ','), lambda x: regexp_replace(x, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'))) AS cat
           FROM business_records) WHERE cat <> '')
SELECT k.category, sum(c.stars) / count(*) AS stars, count(*) AS n, count(DISTINCT k.business_id) AS n_business
FROM cur c JOIN cats k USING (business_id)
WHERE c.stars BETWEEN 1 AND 5 GROUP BY k.category
