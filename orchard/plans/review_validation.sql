-- Every review row with the first check it fails, or null.
SELECT review_id, loaded_at,
  CASE WHEN review_id IS NULL OR review_id = '' OR user_id IS NULL OR user_id = ''
            OR business_id IS NULL OR business_id = '' THEN 'missing_key'
       WHEN stars IS NULL OR stars NOT IN (1.0, 2.0, 3.0, 4.0, 5.0) THEN 'bad_stars'
       WHEN NOT coalesce((regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(date, 1, 4) <> '0000' AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL), false) THEN 'bad_date'
       WHEN row_number() OVER (PARTITION BY review_id, loaded_at) > 1 THEN 'duplicate'
  END AS reason
FROM review_records
