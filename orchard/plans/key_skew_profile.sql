-- The twenty heaviest business ids of the review feed and their share of rows.
WITH c AS (SELECT business_id AS key_value, count(*) AS n_rows FROM review_records GROUP BY 1),
t AS (SELECT count(*) AS total FROM review_records),
top AS (SELECT * FROM c ORDER BY n_rows DESC, key_value NULLS LAST LIMIT 20),
r AS (SELECT CAST(row_number() OVER (ORDER BY n_rows DESC, key_value NULLS LAST) AS INTEGER) AS rank,
             key_value, n_rows, n_rows / (SELECT total FROM t) AS share FROM top)
SELECT rank, key_value, n_rows, share, sum(share) OVER (ORDER BY rank) AS cum_share FROM r
