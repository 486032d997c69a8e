WITH comments AS (
    SELECT text, predicted_label AS old_label, confidence AS stored FROM prediction_log
),
-- include: corpus_model
SELECT
    old_label,
    predicted_label AS new_label,
    count(*) AS predictions,
    avg(stored) AS old_confidence,
    avg(confidence) AS new_confidence
FROM scored
GROUP BY ALL
