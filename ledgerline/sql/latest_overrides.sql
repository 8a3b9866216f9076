-- Current hand correction per kind and key.
SELECT override_type, transaction_key, value, subcategory, notes, created_at FROM (
  SELECT *, row_number() OVER (PARTITION BY override_type, transaction_key
                               ORDER BY created_at DESC, value DESC NULLS LAST, subcategory DESC NULLS LAST, notes DESC NULLS LAST) AS rn
  FROM override_log) WHERE rn = 1
