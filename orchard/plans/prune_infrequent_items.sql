-- Visitor baskets keeping only venues held by at least ceil(2% of visitors) baskets.
WITH v AS (
  SELECT coalesce(user_id, '') AS user_id, coalesce(business_id, '') AS business_id
  FROM visit_pairs
  WHERE NOT coalesce(user_id = 'user_id' AND business_id = 'business_id', false)),
b AS (SELECT DISTINCT user_id AS basket_id, business_id AS item FROM v),
params AS (SELECT greatest(2, CAST(ceil(count(DISTINCT basket_id) * 0.02) AS BIGINT)) AS s FROM b),
f AS (SELECT item FROM b GROUP BY item HAVING count(*) >= (SELECT s FROM params)),
n AS (SELECT basket_id, count(*) AS n FROM b GROUP BY basket_id)
SELECT b.basket_id, list_sort(list(b.item)) AS items, CAST(max(n.n) - count(*) AS INTEGER) AS n_removed
FROM b JOIN f USING (item) JOIN n USING (basket_id) GROUP BY b.basket_id
