-- One summary row per review version over the upserted review table.
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_key, review_version
                                   ORDER BY reviewed_at DESC, response_id DESC NULLS LAST, rationale DESC NULLS LAST) AS rn
      FROM review_decisions) WHERE rn = 1)
SELECT review_version, count(*) AS reviewed_count,
  count(*) FILTER (WHERE review_method = 'deterministic_clear') AS deterministic_clear_count,
  count(*) FILTER (WHERE coalesce(review_method, '') <> 'deterministic_clear') AS model_reviewed_count,
  count(*) FILTER (WHERE requires_human_review) AS human_review_count,
  count(*) FILTER (WHERE is_anomaly) AS anomaly_count,
  min(reviewed_at) AS first_reviewed_at, max(reviewed_at) AS last_reviewed_at
FROM r GROUP BY review_version
