-- Frequent venue sets with no proper superset of equal support.
WITH RECURSIVE v AS (
  SELECT coalesce(user_id, '') AS user_id, coalesce(business_id, '') AS business_id
  FROM visit_pairs
  WHERE NOT coalesce(user_id = 'user_id' AND business_id = 'business_id', false)),
edges AS (SELECT user_id AS basket_id, business_id AS item FROM v),
params AS (SELECT greatest(2, CAST(ceil(count(DISTINCT basket_id) * 0.02) AS BIGINT)) AS s FROM edges),
e AS (SELECT DISTINCT basket_id, item FROM edges),
grown AS (
  SELECT basket_id, item AS last_item, [item] AS itemset, 1 AS k
  FROM e QUALIFY count(*) OVER (PARTITION BY item) >= (SELECT s FROM params)
  UNION ALL
  SELECT g.basket_id, e.item, list_append(g.itemset, e.item), g.k + 1
  FROM grown g JOIN e ON e.basket_id = g.basket_id AND e.item > g.last_item
  QUALIFY count(*) OVER (PARTITION BY g.itemset, e.item) >= (SELECT s FROM params)
),
freq AS (SELECT itemset, CAST(k AS INTEGER) AS k, count(*) AS support FROM grown GROUP BY ALL)
SELECT f.itemset, f.k, f.support FROM freq f
WHERE NOT EXISTS (SELECT 1 FROM freq g WHERE g.k > f.k AND g.support = f.support
                  AND list_has_all(g.itemset, f.itemset))
