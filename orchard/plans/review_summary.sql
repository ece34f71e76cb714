-- One summary record of current reviews: totals, reviews in 2018, distinct
-- users and businesses, and the ten most active of each.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1),
u AS (SELECT user_id AS id, count(*) AS count FROM cur GROUP BY user_id),
b AS (SELECT business_id AS id, count(*) AS count FROM cur GROUP BY business_id),
tu AS (SELECT list({'id': id, 'count': count} ORDER BY count DESC, id NULLS LAST) AS l FROM u),
tb AS (SELECT list({'id': id, 'count': count} ORDER BY count DESC, id NULLS LAST) AS l FROM b)
SELECT (SELECT count(*) FROM cur) AS n_review,
       (SELECT count(*) FROM cur WHERE contains(date, '2018')) AS n_review_year,
       (SELECT count(*) FROM u) AS n_user,
       (SELECT l[1:10] FROM tu) AS top_users,
       (SELECT count(*) FROM b) AS n_business,
       (SELECT l[1:10] FROM tb) AS top_businesses
