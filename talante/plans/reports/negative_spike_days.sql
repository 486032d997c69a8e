WITH
-- include: dated_log
, daily AS (
    SELECT
        scored_on,
        count(*) AS predictions,
        count(*) FILTER (predicted_label = 'negativo') AS negatives
    FROM log
    WHERE scored_on IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT d.*, sum(b.negatives) / sum(b.predictions) AS baseline_share
    FROM daily d LEFT JOIN daily b ON d.scored_on - b.scored_on BETWEEN 1 AND 14
    GROUP BY ALL
)
SELECT
    *,
    negatives / predictions / nullif(baseline_share, 0) AS lift,
    coalesce(negatives >= 10 AND round(lift, 6) >= 1.25, false) AS spike
FROM compared
