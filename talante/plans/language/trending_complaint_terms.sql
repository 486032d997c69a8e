WITH
-- include: dated_log
, texts AS (FROM log WHERE predicted_label = 'negativo' AND week_start IS NOT NULL),
-- include: terms
, weekly AS (
    SELECT week_start, term, count(*) AS mentions FROM texts JOIN terms USING (text) GROUP BY ALL
), compared AS (
    SELECT
        w.*,
        coalesce(p.mentions, 0) AS previous_mentions,
        (w.mentions + 1) / (previous_mentions + 1) AS growth
    FROM weekly w LEFT JOIN weekly p ON w.term = p.term AND w.week_start = p.week_start + 7
)
SELECT
    week_start,
    row_number() OVER (PARTITION BY week_start ORDER BY growth DESC, mentions DESC, term)::INT
        AS place,
    term,
    mentions,
    previous_mentions,
    growth
FROM compared
WHERE mentions >= 3 AND growth > 1
QUALIFY place <= 20
