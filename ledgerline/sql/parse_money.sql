-- Every raw feed amount cell with its parsed amount.
SELECT amount AS raw_amount, CASE WHEN regexp_full_match(replace(replace(amount, ',', ''), '$', ''), '[+-]?(\d+(\.\d{0,2})?|\.\d{1,2})') THEN CAST(replace(replace(amount, ',', ''), '$', '') AS DECIMAL(18,2)) END AS amount FROM ledger_feed
