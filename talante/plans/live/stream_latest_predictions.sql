SELECT *, row_number() OVER newest::INT AS place
FROM prediction_log
WHERE predicted_label IS NOT NULL AND scored_at IS NOT NULL
WINDOW newest AS (PARTITION BY predicted_label ORDER BY scored_at DESC, prediction_id DESC)
QUALIFY place <= 20
