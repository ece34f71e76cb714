-- Baskets per number of valid lines, and cumulative.
WITH lines AS (
  SELECT * FROM grocery_lines
  WHERE NOT coalesce(transaction_dt = 'TRANSACTION_DT' AND customer_id = 'CUSTOMER_ID' AND age_group = 'AGE_GROUP' AND pin_code = 'PIN_CODE' AND product_subclass = 'PRODUCT_SUBCLASS' AND product_id = 'PRODUCT_ID' AND amount = 'AMOUNT' AND asset = 'ASSET' AND sales_price = 'SALES_PRICE', false)),
pairs AS (
  SELECT coalesce(transaction_dt, '') || '-' || coalesce(customer_id, '') AS basket_id,
         CASE WHEN regexp_full_match(p, '[0-9]+') THEN TRY_CAST(p AS BIGINT) END AS item,
         transaction_dt, age_group
  FROM (SELECT *, regexp_replace(product_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS p FROM lines)),
sizes AS (SELECT basket_id, count(*) AS n FROM pairs WHERE item IS NOT NULL GROUP BY basket_id),
h AS (SELECT CAST(n AS INTEGER) AS n_lines, count(*) AS n_baskets FROM sizes GROUP BY n)
SELECT n_lines, n_baskets, CAST(sum(n_baskets) OVER (ORDER BY n_lines) AS BIGINT) AS cum_baskets FROM h
