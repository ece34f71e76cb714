-- Business ids with several directory rows and whether they conflict.
WITH r AS (SELECT * FROM business_records QUALIFY count(*) OVER (PARTITION BY business_id) >= 2),
v AS (SELECT DISTINCT business_id, name, address, city, state, postal_code, latitude, longitude, stars,
             review_count, is_open, list_sort(map_entries(attributes)) AS attributes, categories, hours FROM r)
SELECT business_id, (SELECT count(*) FROM r r2 WHERE r2.business_id IS NOT DISTINCT FROM v.business_id) AS n_rows,
       count(*) AS n_variants,
       count(DISTINCT city) + max(CASE WHEN city IS NULL THEN 1 ELSE 0 END) AS n_cities,
       count(*) > 1 AS conflicting
FROM v GROUP BY business_id
