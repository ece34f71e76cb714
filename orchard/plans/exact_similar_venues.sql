-- Venue pairs whose visitor sets have Jaccard similarity of at least 0.5.
WITH v AS (
  SELECT DISTINCT coalesce(user_id, '') AS user_id, coalesce(business_id, '') AS business_id
  FROM visit_pairs
  WHERE NOT coalesce(user_id = 'user_id' AND business_id = 'business_id', false)),
n AS (SELECT business_id, count(*) AS c FROM v GROUP BY business_id),
i AS (SELECT a.business_id AS business_a, b.business_id AS business_b, count(*) AS n_common
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.business_id < b.business_id
      GROUP BY 1, 2)
SELECT i.business_a, i.business_b, i.n_common / (x.c + y.c - i.n_common) AS jaccard, i.n_common
FROM i JOIN n x ON x.business_id = i.business_a JOIN n y ON y.business_id = i.business_b
WHERE i.n_common / (x.c + y.c - i.n_common) >= 0.5
