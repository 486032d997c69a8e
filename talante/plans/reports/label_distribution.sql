SELECT
    predicted_label,
    count(*) AS predictions,
    count(*) / sum(count(*)) OVER () AS share,
    avg(confidence) AS avg_confidence
FROM prediction_log
GROUP BY predicted_label
