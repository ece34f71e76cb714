-- Distinct visit pairs without header copies, with their number of copies.
WITH v AS (
  SELECT coalesce(user_id, '') AS user_id, coalesce(business_id, '') AS business_id
  FROM visit_pairs
  WHERE NOT coalesce(user_id = 'user_id' AND business_id = 'business_id', false))
SELECT user_id, business_id, count(*) AS n_copies FROM v GROUP BY ALL
