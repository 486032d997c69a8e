WITH
-- include: requests
, comments AS (FROM requests WHERE outcome = 'accepted'),
-- include: corpus_model
SELECT 'request' AS origin, predicted_label, count(*) AS predictions FROM scored GROUP BY 2
UNION ALL
SELECT 'log', predicted_label, count(*) FROM prediction_log GROUP BY 2
