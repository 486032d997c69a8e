WITH settings AS (SELECT 0 AS variant, 32768 AS width, 1::DOUBLE AS smoothing),
examples AS (
    SELECT 0 AS variant, text, label FROM labelled_texts
    WHERE text IS NOT NULL AND label IS NOT NULL
),
subjects AS (SELECT 0 AS variant, text FROM incoming_texts),
texts AS (SELECT text FROM examples UNION SELECT text FROM subjects),
-- include: tokens
, terms AS (
    FROM (SELECT text, unnest(tokens) AS term FROM cleaned)
    WHERE term NOT IN (SELECT lower(word) FROM stop_words)
    UNION ALL
    FROM (SELECT text, unnest(tokens) || ' ' || unnest(tokens[2:]) AS term FROM cleaned)
    WHERE term IS NOT NULL
),
-- include: hashes
, features AS (
    SELECT 0 AS variant, text, (hash % 32768)::INT AS bucket, count(*) AS tf
    FROM terms JOIN hashes USING (term)
    GROUP BY ALL
),
-- include: naive_bayes
SELECT message_id, predicted_label, confidence
FROM incoming_texts JOIN verdicts ON coalesce(text, '') = scored_text
