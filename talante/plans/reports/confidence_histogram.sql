SELECT
    predicted_label,
    CASE WHEN confidence BETWEEN 0 AND 1 THEN least(floor(confidence * 20), 19)::INT END AS bin,
    count(*) AS predictions,
    count(*) / sum(count(*)) OVER (PARTITION BY predicted_label) AS share
FROM prediction_log
GROUP BY predicted_label, bin
