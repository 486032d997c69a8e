WITH
-- include: dated_log
, weekly AS (
    SELECT
        week_start,
        predicted_label AS label,
        count(*) AS n,
        n / sum(count(*)) OVER (PARTITION BY week_start) AS share
    FROM log
    WHERE predicted_label IS NOT NULL AND week_start IS NOT NULL
    GROUP BY week_start, predicted_label
), corpus AS (
    SELECT label, count(*) / sum(count(*)) OVER () AS share FROM labelled_texts
    WHERE text IS NOT NULL AND label IS NOT NULL
    GROUP BY label
), mixes AS (
    SELECT week_start, n, coalesce(w.share, 0) AS p, coalesce(c.share, 0) AS q, (p + q) / 2 AS m
    FROM weekly w
    FULL JOIN (FROM corpus, (SELECT DISTINCT week_start FROM weekly)) c USING (week_start, label)
)
SELECT
    week_start,
    sum(n)::BIGINT AS predictions,
    sum(abs(p - q)) / 2 AS total_variation,
    sum(if(p > 0, p * log2(p / m), 0) + if(q > 0, q * log2(q / m), 0)) / 2 AS js_divergence
FROM mixes
GROUP BY ALL
