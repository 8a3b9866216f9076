-- Cleaned vendor name per distinct description.
WITH d AS (SELECT DISTINCT description FROM ledger_feed WHERE description IS NOT NULL),
c AS (SELECT description,
  nullif(trim(regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(upper(description),
    '^(APLPAY|APPLE PAY|GOOGLE PAY|SQ \*|TST\*|PAYPAL \*)\s*', ''),
    '\b(?:HTTPS?://|WWW\.)', '', 'g'),
    '\.(?:COM|NET|ORG)(?:/[A-Z0-9./_-]*)?', ' ', 'g'),
    '[#*]?[0-9]{2,}', ' ', 'g'),
    '[^A-Z0-9&]+', ' ', 'g')), '') AS t FROM d)
SELECT description,
  CASE WHEN t IS NOT NULL THEN array_to_string(list_transform(string_split(lower(t), ' '), lambda w: upper(w[1]) || w[2:]), ' ') END AS cleaned_vendor
FROM c
