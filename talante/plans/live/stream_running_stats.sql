SELECT
    predicted_label,
    count(*) AS predictions,
    avg(confidence) AS avg_confidence,
    max(scored_at) AS last_scored_at
FROM prediction_log
GROUP BY ALL
