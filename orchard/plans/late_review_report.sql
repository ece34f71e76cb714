-- Per UTC landing month: rows, late rows, very late rows and the greatest lag in days.
WITH t AS (
  SELECT strftime(loaded_at AT TIME ZONE 'UTC', '%Y-%m') AS load_month,
         epoch_us(loaded_at) - epoch_us(CAST(try_strptime(date, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP) AT TIME ZONE 'UTC') AS lag
  FROM review_records WHERE (regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') AND substr(date, 1, 4) <> '0000' AND try_strptime(date, '%Y-%m-%d %H:%M:%S') IS NOT NULL))
SELECT load_month, count(*) AS n_rows, count(*) FILTER (WHERE lag > 86400000000) AS n_late,
       count(*) FILTER (WHERE lag > 30 * 86400000000) AS n_very_late,
       CAST(floor(max(lag) / 86400000000) AS BIGINT) AS max_lag_days
FROM t GROUP BY load_month
