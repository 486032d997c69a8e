SELECT
    window_start,
    window_start + to_hours(6) AS window_end,
    count(*) AS predictions,
    count(*) FILTER (predicted_label = 'negativo') AS negatives,
    predictions >= 20 AND negatives > predictions / 2 AS alert
FROM (
    SELECT
        predicted_label,
        to_timestamp((floor(epoch(scored_at) / 3600) - unnest(range(6))) * 3600) AS window_start
    FROM prediction_log
    WHERE scored_at IS NOT NULL
)
GROUP BY window_start
