WITH per_label AS (
    SELECT predicted_label, count(*) AS n FROM prediction_log
    WHERE predicted_label IS NOT NULL
    GROUP BY ALL
)
SELECT
    count(*) AS total,
    (
        SELECT map_from_entries(coalesce(list((predicted_label, n) ORDER BY predicted_label), []))
        FROM per_label
    ) AS distribution,
    if(count(*) = 0, 0, avg(confidence)) AS avg_confidence
FROM prediction_log
