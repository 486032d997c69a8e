WITH history AS (
    SELECT
        *,
        lag(predicted_label) OVER (PARTITION BY text ORDER BY scored_at, prediction_id) AS earlier
    FROM prediction_log
    WHERE text IS NOT NULL AND predicted_label IS NOT NULL AND scored_at IS NOT NULL
)
SELECT
    text,
    count(*) AS predictions,
    count(DISTINCT predicted_label) AS distinct_labels,
    count(*) FILTER (earlier <> predicted_label) AS label_changes,
    first(predicted_label ORDER BY scored_at, prediction_id) AS first_label,
    last(predicted_label ORDER BY scored_at, prediction_id) AS last_label
FROM history
GROUP BY text
HAVING count(*) > 1
