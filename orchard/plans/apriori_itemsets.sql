-- Product sets in at least ceil(1% of kept baskets) baskets with more than 4 valid lines.
WITH RECURSIVE lines AS (
  SELECT * FROM grocery_lines
  WHERE NOT coalesce(transaction_dt = 'TRANSACTION_DT' AND customer_id = 'CUSTOMER_ID' AND age_group = 'AGE_GROUP' AND pin_code = 'PIN_CODE' AND product_subclass = 'PRODUCT_SUBCLASS' AND product_id = 'PRODUCT_ID' AND amount = 'AMOUNT' AND asset = 'ASSET' AND sales_price = 'SALES_PRICE', false)),
pairs AS (
  SELECT coalesce(transaction_dt, '') || '-' || coalesce(customer_id, '') AS basket_id,
         CASE WHEN regexp_full_match(p, '[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS item,
         transaction_dt, age_group
  FROM (SELECT *, regexp_replace(product_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS p FROM lines)),
kept AS (
  SELECT basket_id, item FROM pairs WHERE item IS NOT NULL
  QUALIFY count(*) OVER (PARTITION BY basket_id) > 4),
params AS (SELECT greatest(2, CAST(ceil(count(DISTINCT basket_id) * 0.01) AS BIGINT)) AS s,
                  count(DISTINCT basket_id) AS n FROM kept),
e AS (SELECT DISTINCT basket_id, item FROM kept),
grown AS (
  SELECT basket_id, item AS last_item, [item] AS itemset, 1 AS k
  FROM e QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT s FROM params)
  UNION ALL
  SELECT g.basket_id, e.item, list_append(g.itemset, e.item), g.k + 1
  FROM grown g JOIN e ON e.basket_id = g.basket_id AND e.item > g.last_item
  QUALIFY count(*) OVER (PARTITION BY g.itemset, e.item) >= (SELECT s FROM params)
),
freq AS (SELECT itemset, CAST(k AS INTEGER) AS k, count(*) AS support FROM grown GROUP BY ALL)
SELECT itemset, k, support FROM freq
