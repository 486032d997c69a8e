SELECT
    *,
    row_number() OVER (ORDER BY scored_at DESC NULLS LAST, prediction_id DESC) AS list_position,
    count(*) OVER () AS total
FROM prediction_log
WHERE predicted_label = 'negativo'
