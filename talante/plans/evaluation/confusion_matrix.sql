WITH
-- include: graded
SELECT
    label,
    predicted_label,
    count(*) AS texts,
    count(*) / sum(count(*)) OVER (PARTITION BY label) AS share
FROM scored
GROUP BY label, predicted_label
