-- Date range the feed covers per account.
WITH nf AS (SELECT
  CASE WHEN coalesce(transaction_id, '') <> '' THEN transaction_id
       ELSE sha256(coalesce(CAST(d AS VARCHAR), '') || '|' || coalesce(description, '') || '|' || coalesce(CAST(a AS VARCHAR), '') || '|' || coalesce(account_id, account, '')) END AS transaction_key,
  d AS transaction_date, description, full_description, category AS source_category, a AS amount,
  account AS account_name, account_no AS account_number_masked, institution,
  CASE
  WHEN regexp_full_match(month, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(month, '-', 1) AS INT), CAST(split_part(month, '-', 2) AS INT), CAST(split_part(month, '-', 3) AS INT)) AS DATE)
  WHEN regexp_full_match(month, '\d{1,2}/\d{1,2}/\d{2}') THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(month, '/', 3) AS INT) <= 68 THEN 2000 ELSE 1900 END + CAST(split_part(month, '/', 3) AS INT), CAST(split_part(month, '/', 1) AS INT), CAST(split_part(month, '/', 2) AS INT)) AS DATE)
  WHEN regexp_full_match(month, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(month, '/', 3) AS INT), CAST(split_part(month, '/', 1) AS INT), CAST(split_part(month, '/', 2) AS INT)) AS DATE)
END AS transaction_month, CASE
  WHEN regexp_full_match(week, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(week, '-', 1) AS INT), CAST(split_part(week, '-', 2) AS INT), CAST(split_part(week, '-', 3) AS INT)) AS DATE)
  WHEN regexp_full_match(week, '\d{1,2}/\d{1,2}/\d{2}') THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(week, '/', 3) AS INT) <= 68 THEN 2000 ELSE 1900 END + CAST(split_part(week, '/', 3) AS INT), CAST(split_part(week, '/', 1) AS INT), CAST(split_part(week, '/', 2) AS INT)) AS DATE)
  WHEN regexp_full_match(week, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(week, '/', 3) AS INT), CAST(split_part(week, '/', 1) AS INT), CAST(split_part(week, '/', 2) AS INT)) AS DATE)
END AS transaction_week, transaction_id, account_id, check_number,
  CASE
  WHEN regexp_full_match(date_added, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(date_added, '-', 1) AS INT), CAST(split_part(date_added, '-', 2) AS INT), CAST(split_part(date_added, '-', 3) AS INT)) AS DATE)
  WHEN regexp_full_match(date_added, '\d{1,2}/\d{1,2}/\d{2}') THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(date_added, '/', 3) AS INT) <= 68 THEN 2000 ELSE 1900 END + CAST(split_part(date_added, '/', 3) AS INT), CAST(split_part(date_added, '/', 1) AS INT), CAST(split_part(date_added, '/', 2) AS INT)) AS DATE)
  WHEN regexp_full_match(date_added, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(date_added, '/', 3) AS INT), CAST(split_part(date_added, '/', 1) AS INT), CAST(split_part(date_added, '/', 2) AS INT)) AS DATE)
END AS date_added, categorized_by, source
FROM (SELECT *, CASE
  WHEN regexp_full_match(date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(date, '-', 1) AS INT), CAST(split_part(date, '-', 2) AS INT), CAST(split_part(date, '-', 3) AS INT)) AS DATE)
  WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{2}') THEN try_cast(printf('%04d-%02d-%02d', CASE WHEN CAST(split_part(date, '/', 3) AS INT) <= 68 THEN 2000 ELSE 1900 END + CAST(split_part(date, '/', 3) AS INT), CAST(split_part(date, '/', 1) AS INT), CAST(split_part(date, '/', 2) AS INT)) AS DATE)
  WHEN regexp_full_match(date, '\d{1,2}/\d{1,2}/\d{4}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(date, '/', 3) AS INT), CAST(split_part(date, '/', 1) AS INT), CAST(split_part(date, '/', 2) AS INT)) AS DATE)
END AS d, CASE WHEN regexp_full_match(replace(replace(amount, ',', ''), '$', ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN CAST(replace(replace(amount, ',', ''), '$', '') AS DECIMAL(18,2)) END AS a FROM ledger_feed) f
WHERE d IS NOT NULL AND a IS NOT NULL)
SELECT upper(trim(account_name)) AS coverage_account, min(transaction_date) AS coverage_start, max(transaction_date) AS coverage_end
FROM nf GROUP BY 1
