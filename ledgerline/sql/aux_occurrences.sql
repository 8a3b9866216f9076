-- Usable export rows, numbered among identical rows (key column left out).
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY transaction_date, name, amount, status, category, parent_category, excluded, tags, transaction_type, account_name, account_mask, note, recurring) AS occurrence,
         count(*) OVER (PARTITION BY transaction_date, name, amount, status, category, parent_category, excluded, tags, transaction_type, account_name, account_mask, note, recurring) AS n_identical
  FROM aux_export
  WHERE lower(trim(status)) = 'posted' AND lower(trim(transaction_type)) = 'regular' AND lower(trim(excluded)) = 'false'
    AND CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(transaction_date, '-', 1) AS INT), CAST(split_part(transaction_date, '-', 2) AS INT), CAST(split_part(transaction_date, '-', 3) AS INT)) AS DATE) END IS NOT NULL AND CASE WHEN regexp_full_match(amount, '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN CAST(amount AS DECIMAL(18,2)) END IS NOT NULL)
SELECT CASE WHEN regexp_full_match(transaction_date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(transaction_date, '-', 1) AS INT), CAST(split_part(transaction_date, '-', 2) AS INT), CAST(split_part(transaction_date, '-', 3) AS INT)) AS DATE) END AS transaction_date, name, CASE WHEN regexp_full_match(amount, '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN CAST(amount AS DECIMAL(18,2)) END AS amount, account_name, account_mask,
       CAST(occurrence AS INT) AS occurrence, CAST(n_identical AS INT) AS n_identical
FROM r
