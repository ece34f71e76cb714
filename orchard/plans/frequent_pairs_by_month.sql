-- Product pairs in at least ceil(2% of the months kept baskets) baskets, per month.
WITH lines AS (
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
mon AS (SELECT basket_id,
               strftime(try_strptime(min(transaction_dt), '%m/%d/%Y'), '%Y-%m') AS month
        FROM pairs WHERE item IS NOT NULL
          AND regexp_full_match(transaction_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        GROUP BY basket_id),
d AS (SELECT DISTINCT k.basket_id, m.month, k.item FROM kept k JOIN mon m USING (basket_id)
      WHERE m.month IS NOT NULL),
n AS (SELECT month, CAST(ceil(count(DISTINCT basket_id) * 0.02) AS BIGINT) AS t FROM d GROUP BY month)
SELECT a.month, [a.item, b.item] AS itemset, count(*) AS support
FROM d a JOIN d b ON a.basket_id = b.basket_id AND a.item < b.item
GROUP BY a.month, a.item, b.item
HAVING count(*) >= (SELECT t FROM n WHERE n.month = a.month)
