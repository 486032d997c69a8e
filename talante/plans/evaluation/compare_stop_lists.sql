WITH
-- include: gradable
, settings AS (
    SELECT
        unnest(['full', 'keep_negations', 'none']) AS variant, 2048 AS width, 1::DOUBLE AS smoothing
),
dropped AS (
    SELECT variant, lower(word) AS term FROM stop_words, settings
    WHERE variant = 'full' OR variant = 'keep_negations' AND term NOT IN ('no', 'ni', 'sin', 'nada')
),
examples AS (SELECT variant, text, label FROM complete, settings),
subjects AS (SELECT variant, text, label FROM gradable, settings),
texts AS (SELECT text FROM examples UNION SELECT text FROM subjects),
-- include: tokens
, terms AS (
    FROM (SELECT variant, text, unnest(tokens) AS term FROM cleaned, settings)
    ANTI JOIN dropped USING (variant, term)
),
-- include: hashes
, features AS (
    SELECT variant, text, (hash % 2048)::INT AS bucket, count(*) AS tf
    FROM terms JOIN hashes USING (term)
    GROUP BY ALL
),
-- include: naive_bayes
, scored AS (
    SELECT s.variant, label, v.predicted_label, f.predicted_label AS usual
    FROM subjects s
    JOIN verdicts v ON v.variant = s.variant AND v.scored_text = coalesce(text, '')
    JOIN verdicts f ON f.variant = 'full' AND f.scored_text = v.scored_text
)
SELECT
    variant,
    count(label) AS texts,
    count(*) FILTER (label = predicted_label) AS correct,
    count(*) FILTER (usual <> predicted_label) AS changed
FROM settings LEFT JOIN scored USING (variant)
GROUP BY ALL
