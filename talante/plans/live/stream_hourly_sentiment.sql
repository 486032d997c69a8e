WITH
-- include: scored_incoming
SELECT
    to_timestamp(floor(epoch(arrived_at) / 3600) * 3600) AS hour_start,
    predicted_label,
    count(*) AS predictions,
    avg(confidence) AS avg_confidence
FROM scored
GROUP BY ALL
