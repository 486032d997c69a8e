WITH
-- include: graded
, bins AS (
    SELECT
        least(floor(confidence * 10), 9)::INT AS bin,
        count(*) AS texts,
        avg(confidence) AS avg_confidence,
        count(*) FILTER (label = predicted_label) AS correct
    FROM scored
    GROUP BY ALL
)
SELECT
    bin,
    texts,
    avg_confidence,
    correct / texts AS accuracy,
    sum(texts) OVER above / sum(texts) OVER () AS coverage_from,
    sum(correct) OVER above / sum(texts) OVER above AS accuracy_from
FROM bins
WINDOW above AS (ORDER BY bin DESC)
