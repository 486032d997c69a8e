WITH
-- include: scored_incoming
SELECT
    predicted_label,
    count(*) AS predictions,
    avg(confidence) AS avg_confidence,
    (SELECT count(*) FROM scored) AS total,
    (SELECT avg(confidence) FROM scored) AS overall_confidence
FROM scored
GROUP BY predicted_label
