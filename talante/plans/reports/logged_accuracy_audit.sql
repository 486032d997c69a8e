WITH
-- include: dated_log
, hand_labels AS (
    SELECT text, label FROM labelled_texts
    WHERE text IS NOT NULL AND label IS NOT NULL
    GROUP BY text, label
    QUALIFY row_number() OVER (PARTITION BY text ORDER BY count(*) DESC, label) = 1
)
SELECT
    week_start,
    count(*) AS predictions,
    count(label) AS matched,
    count(*) FILTER (label = predicted_label) AS agreed,
    agreed / nullif(count(label), 0) AS agreement
FROM log LEFT JOIN hand_labels USING (text)
GROUP BY week_start
