-- Feed rows with the full account number column redacted.
SELECT date, description, full_description, category, amount, account,
       CASE WHEN account_no IS NULL OR account_no = '' THEN account_no ELSE '[redacted]' END AS account_no,
       institution, month, week, transaction_id, account_id, check_number, date_added, categorized_by, source
FROM ledger_feed
