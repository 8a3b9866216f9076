-- Excluded export rows assigned to active project definitions.
SELECT d.epic_definition_id,
  sha256(d.epic_definition_id || CASE WHEN d.split_by_year THEN '#' || CAST(year(CASE WHEN regexp_full_match(a.transaction_date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(a.transaction_date, '-', 1) AS INT), CAST(split_part(a.transaction_date, '-', 2) AS INT), CAST(split_part(a.transaction_date, '-', 3) AS INT)) AS DATE) END) AS VARCHAR) ELSE '' END) AS epic_id,
  CASE WHEN d.split_by_year THEN d.epic_name || ' ' || CAST(year(CASE WHEN regexp_full_match(a.transaction_date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(a.transaction_date, '-', 1) AS INT), CAST(split_part(a.transaction_date, '-', 2) AS INT), CAST(split_part(a.transaction_date, '-', 3) AS INT)) AS DATE) END) AS VARCHAR) ELSE d.epic_name END AS epic_name,
  d.epic_type, CASE WHEN regexp_full_match(a.transaction_date, '\d{4}-\d{1,2}-\d{1,2}') THEN try_cast(printf('%04d-%02d-%02d', CAST(split_part(a.transaction_date, '-', 1) AS INT), CAST(split_part(a.transaction_date, '-', 2) AS INT), CAST(split_part(a.transaction_date, '-', 3) AS INT)) AS DATE) END AS transaction_date, a.name AS source_name, CASE WHEN regexp_full_match(a.amount, '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN CAST(a.amount AS DECIMAL(18,2)) END AS source_amount,
  a.account_mask AS source_account_mask, a.category AS source_category
FROM aux_export a JOIN epic_definitions d
  ON d.active
 AND regexp_replace(lower(coalesce(d.source_parent_category, '')), '[^a-z0-9]+', '', 'g') = regexp_replace(lower(coalesce(a.parent_category, '')), '[^a-z0-9]+', '', 'g')
 AND regexp_replace(lower(coalesce(d.source_category, '')), '[^a-z0-9]+', '', 'g') = regexp_replace(lower(coalesce(a.category, '')), '[^a-z0-9]+', '', 'g')
WHERE lower(trim(coalesce(a.excluded, ''))) = 'true'
