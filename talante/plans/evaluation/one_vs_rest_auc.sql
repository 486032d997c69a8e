-- By the rank sum of the positives (Mann-Whitney), equal scores sharing their mean rank.
WITH
-- include: graded
, ranked AS (
    SELECT
        p.label,
        p.label = c.label AS positive,
        round(posterior, 6) AS score,
        rank() OVER (PARTITION BY p.label ORDER BY score)
            + (count(*) OVER (PARTITION BY p.label, score) - 1) / 2 AS mean_rank
    FROM comments c JOIN posteriors p ON coalesce(text, '') = scored_text
)
SELECT
    label,
    count(*) FILTER (positive) AS positives,
    count(*) FILTER (NOT positive) AS negatives,
    (sum(mean_rank) FILTER (positive) - positives * (positives + 1) / 2)
        / nullif(positives * negatives, 0) AS auc
FROM classes LEFT JOIN ranked USING (label)
GROUP BY label
