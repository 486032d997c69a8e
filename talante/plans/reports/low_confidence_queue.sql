SELECT
    predicted_label,
    row_number() OVER (
        PARTITION BY predicted_label ORDER BY min(confidence), count(*) DESC, text)::INT AS place,
    text,
    min(confidence) AS min_confidence,
    count(*) AS predictions
FROM prediction_log
WHERE text IS NOT NULL AND predicted_label IS NOT NULL AND confidence > 0
GROUP BY predicted_label, text
QUALIFY place <= 50
