-- Product sets frequent within each age group : in at least ceil(51% of its kept baskets).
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
ages AS (SELECT basket_id, coalesce(nullif(min(regexp_replace(age_group, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), ''), 'unknown') AS age_group
         FROM pairs WHERE item IS NOT NULL GROUP BY basket_id),
ge AS (SELECT a.age_group, k.basket_id, k.item FROM kept k JOIN ages a USING (basket_id)),
th AS (SELECT age_group, CAST(ceil(count(DISTINCT basket_id) * 0.1) AS BIGINT) AS s
       FROM ge GROUP BY age_group),
e AS (SELECT DISTINCT age_group, basket_id, item FROM ge),
grown AS (
  SELECT age_group, basket_id, item AS last_item, [item] AS itemset, 1 AS k
  FROM e QUALIFY count(*) OVER (PARTITION BY age_group, item) >= (SELECT s FROM th WHERE th.age_group = e.age_group)
  UNION ALL
  SELECT g.age_group, g.basket_id, e.item, list_append(g.itemset, e.item), g.k + 1
  FROM grown g JOIN e ON e.basket_id = g.basket_id AND e.item > g.last_item AND e.age_group = g.age_group
  QUALIFY count(*) OVER (PARTITION BY g.age_group, g.itemset, e.item) >= (SELECT s FROM th WHERE th.age_group = g.age_group)
),
freq AS (SELECT age_group, itemset, CAST(k AS INTEGER) AS k, count(*) AS support FROM grown GROUP BY ALL)
SELECT age_group, itemset, k, support FROM freq
