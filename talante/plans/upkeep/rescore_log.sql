WITH comments AS (
    SELECT prediction_id, text, scored_at, predicted_label AS old_label FROM prediction_log
),
-- include: corpus_model
SELECT
    prediction_id,
    text,
    predicted_label,
    confidence,
    scored_at,
    old_label IS DISTINCT FROM predicted_label AS label_changed
FROM scored
