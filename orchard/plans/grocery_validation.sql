-- Every grocery line with the first reason it cannot be used, or null.
SELECT transaction_dt, customer_id, product_id,
  CASE WHEN coalesce(transaction_dt = 'TRANSACTION_DT' AND customer_id = 'CUSTOMER_ID' AND age_group = 'AGE_GROUP' AND pin_code = 'PIN_CODE' AND product_subclass = 'PRODUCT_SUBCLASS' AND product_id = 'PRODUCT_ID' AND amount = 'AMOUNT' AND asset = 'ASSET' AND sales_price = 'SALES_PRICE', false) THEN 'header'
       WHEN NOT coalesce(regexp_full_match(transaction_dt, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                         AND try_strptime(transaction_dt, '%m/%d/%Y') IS NOT NULL, false) THEN 'bad_date'
       WHEN CASE WHEN regexp_full_match(regexp_replace(product_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(product_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END IS NULL THEN 'bad_product'
       WHEN coalesce(CASE WHEN regexp_full_match(regexp_replace(amount, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(amount, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END <= 0, true) THEN 'bad_amount'
       WHEN CASE WHEN regexp_full_match(regexp_replace(sales_price, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g'), '[0-9]+') THEN TRY_CAST(regexp_replace(sales_price, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') AS BIGINT) END IS NULL THEN 'bad_price'
  END AS reason
FROM grocery_lines
