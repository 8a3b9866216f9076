-- Review table after merging every decision; the latest review per key and version wins.
SELECT transaction_key, review_version, reviewed_at, severity, is_anomaly, requires_human_review, rationale, suggested_category_id
FROM (SELECT *, row_number() OVER (PARTITION BY transaction_key, review_version
                                   ORDER BY reviewed_at DESC, response_id DESC NULLS LAST, rationale DESC NULLS LAST) AS rn
      FROM review_decisions) WHERE rn = 1
