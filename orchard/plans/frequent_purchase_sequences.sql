-- Products that customers bought in the same order on different days.
WITH RECURSIVE lines AS (
  SELECT DISTINCT customer_id AS customer,
         try_strptime(transaction_dt, '%m/%d/%Y')::DATE AS day,
         TRY_CAST(regexp_replace(product_id, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) AS item
  FROM grocery_lines
  WHERE regexp_full_match(transaction_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
    AND regexp_full_match(regexp_replace(product_id, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+')),
bought AS (SELECT * FROM lines WHERE day IS NOT NULL AND item IS NOT NULL),
params AS (SELECT greatest(2, CAST(ceil(count(DISTINCT customer) * 0.05) AS BIGINT)) AS s FROM bought),
kept AS (SELECT * FROM bought WHERE item IN (
  SELECT item FROM bought GROUP BY item HAVING count(DISTINCT customer) >= (SELECT s FROM params))),
-- each level keeps the earliest day on which a customer completes a sequence
reached AS (
  SELECT customer, [item] AS sequence, min(day) AS day FROM kept GROUP BY ALL
  UNION ALL
  SELECT customer, sequence, day FROM (
    SELECT *, count(*) OVER (PARTITION BY sequence) AS n FROM (
      SELECT r.customer, list_append(r.sequence, k.item) AS sequence, min(k.day) AS day
      FROM reached r JOIN kept k ON k.customer = r.customer AND k.day > r.day GROUP BY ALL))
  WHERE n >= (SELECT s FROM params))
SELECT sequence, CAST(len(sequence) AS INTEGER) AS k, count(*) AS support
FROM reached GROUP BY sequence HAVING count(*) >= (SELECT s FROM params)
