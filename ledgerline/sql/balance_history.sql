-- Typed balance snapshots with their keys.
SELECT CASE WHEN coalesce(balance_id, '') <> '' THEN balance_id
            ELSE sha256(coalesce(CAST(d AS VARCHAR), '') || '|' || coalesce(time, '') || '|' || coalesce(account_id, account, '')) END AS balance_key,
  d AS balance_date,
  CASE WHEN regexp_full_match(time, '([01]\d|2[0-3]):[0-5]\d:[0-5]\d') THEN time END AS balance_time_utc,
  account AS account_name, account_no AS account_number_masked, institution, b AS balance, account_id, balance_id,
  type AS account_type, lower(class) AS account_class, source
FROM (SELECT *, CASE
  WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(date, '-', 1) AS INT), CAST(split_part(date, '-', 2) AS INT), CAST(split_part(date, '-', 3) AS INT)) AS DATE)
  WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{2}') THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(date, '/', 3) AS INT) <= 68 THEN 2000 ELSE 1900 END + CAST(split_part(date, '/', 3) AS INT), CAST(split_part(date, '/', 1) AS INT), CAST(split_part(date, '/', 2) AS INT)) AS DATE)
  WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(date, '/', 3) AS INT), CAST(split_part(date, '/', 1) AS INT), CAST(split_part(date, '/', 2) AS INT)) AS DATE)
END AS d, CASE WHEN regexp_full_match(replace(replace(balance, ',', ''), '$', ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN CAST(replace(replace(balance, ',', ''), '$', '') AS DECIMAL(18,2)) END AS b FROM balance_feed) x
WHERE d IS NOT NULL AND b IS NOT NULL
