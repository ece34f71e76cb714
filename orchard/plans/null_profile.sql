-- Per column of the review feed: rows, nulls, blank strings, distinct non-null values.
SELECT 'review_id' AS column_name, count(*) AS n_rows, count(*) - count(review_id) AS n_null, CAST(count(*) FILTER (WHERE review_id IS NOT NULL AND regexp_replace(review_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS n_blank, count(DISTINCT review_id) AS n_distinct FROM review_records
UNION ALL
SELECT 'user_id' AS column_name, count(*) AS n_rows, count(*) - count(user_id) AS n_null, CAST(count(*) FILTER (WHERE user_id IS NOT NULL AND regexp_replace(user_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS n_blank, count(DISTINCT user_id) AS n_distinct FROM review_records
UNION ALL
SELECT 'business_id' AS column_name, count(*) AS n_rows, count(*) - count(business_id) AS n_null, CAST(count(*) FILTER (WHERE business_id IS NOT NULL AND regexp_replace(business_id, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS n_blank, count(DISTINCT business_id) AS n_distinct FROM review_records
UNION ALL
SELECT 'stars' AS column_name, count(*) AS n_rows, count(*) - count(stars) AS n_null, CAST(0 AS BIGINT) AS n_blank, count(DISTINCT stars) AS n_distinct FROM review_records
UNION ALL
SELECT 'useful' AS column_name, count(*) AS n_rows, count(*) - count(useful) AS n_null, CAST(0 AS BIGINT) AS n_blank, count(DISTINCT useful) AS n_distinct FROM review_records
UNION ALL
SELECT 'funny' AS column_name, count(*) AS n_rows, count(*) - count(funny) AS n_null, CAST(0 AS BIGINT) AS n_blank, count(DISTINCT funny) AS n_distinct FROM review_records
UNION ALL
SELECT 'cool' AS column_name, count(*) AS n_rows, count(*) - count(cool) AS n_null, CAST(0 AS BIGINT) AS n_blank, count(DISTINCT cool) AS n_distinct FROM review_records
UNION ALL
SELECT 'text' AS column_name, count(*) AS n_rows, count(*) - count(text) AS n_null, CAST(count(*) FILTER (WHERE text IS NOT NULL AND regexp_replace(text, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS n_blank, count(DISTINCT text) AS n_distinct FROM review_records
UNION ALL
SELECT 'date' AS column_name, count(*) AS n_rows, count(*) - count(date) AS n_null, CAST(count(*) FILTER (WHERE date IS NOT NULL AND regexp_replace(date, '^[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t\n\x0B\f\r\x1C-\x1F \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g') = '') AS BIGINT) AS n_blank, count(DISTINCT date) AS n_distinct FROM review_records
UNION ALL
SELECT 'loaded_at' AS column_name, count(*) AS n_rows, count(*) - count(loaded_at) AS n_null, CAST(0 AS BIGINT) AS n_blank, count(DISTINCT loaded_at) AS n_distinct FROM review_records
