WITH texts AS (FROM prediction_log WHERE predicted_label IS NOT NULL),
-- include: terms
, counts AS (
    SELECT predicted_label, term, sum(occurrences)::BIGINT AS occurrences
    FROM texts JOIN terms USING (text)
    GROUP BY ALL
)
SELECT *, sum(occurrences) OVER (PARTITION BY predicted_label)::BIGINT AS label_terms
FROM counts
QUALIFY occurrences * 200 >= label_terms
