-- One sorted set of venues per visitor.
WITH v AS (
  SELECT coalesce(user_id, '') AS user_id, coalesce(business_id, '') AS business_id
  FROM visit_pairs
  WHERE NOT coalesce(user_id = 'user_id' AND business_id = 'business_id', false))
SELECT user_id AS basket_id, list_sort(list(DISTINCT business_id)) AS items,
       CAST(count(DISTINCT business_id) AS INTEGER) AS n_items
FROM v GROUP BY user_id
