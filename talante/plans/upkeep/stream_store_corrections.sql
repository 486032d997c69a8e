WITH
-- include: merged_log
SELECT
    make_timestamp(epoch_us(scored_at))::DATE AS scored_on,
    predicted_label,
    count(*) AS predictions,
    avg(confidence) AS avg_confidence
FROM merged
GROUP BY ALL
