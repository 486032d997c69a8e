WITH
-- include: requests
, comments AS (
    SELECT text FROM incoming_texts UNION ALL SELECT text FROM requests WHERE outcome = 'accepted'
),
-- include: corpus_model
SELECT
    predicted_label,
    count(*) AS predictions,
    count(*) AS distinct_ids,
    avg(confidence) AS avg_confidence
FROM (
    SELECT predicted_label, confidence FROM prediction_log
    UNION ALL
    SELECT predicted_label, confidence FROM scored
)
GROUP BY ALL
