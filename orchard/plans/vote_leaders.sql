-- The ten reviewers with the most useful votes on current reviews.
WITH cur AS (
  SELECT * FROM review_records
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY loaded_at DESC) = 1)
SELECT CAST(row_number() OVER (ORDER BY sum(useful) DESC, user_id) AS INTEGER) AS rank,
       user_id, CAST(sum(useful) AS BIGINT) AS useful_votes, count(*) AS n_review
FROM cur WHERE user_id IS NOT NULL GROUP BY user_id
ORDER BY useful_votes DESC, user_id LIMIT 10
