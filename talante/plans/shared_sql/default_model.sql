-- The default model of corpus(text, label), applied to comments(text).
settings AS (SELECT 0 AS variant, 2048 AS width, 1::DOUBLE AS smoothing),
examples AS (
    SELECT 0 AS variant, text, label FROM corpus WHERE text IS NOT NULL AND label IS NOT NULL
),
subjects AS (SELECT 0 AS variant, text FROM comments),
texts AS (SELECT text FROM examples UNION SELECT text FROM subjects),
-- include: features
,
-- include: naive_bayes
, scored AS (SELECT * FROM comments JOIN verdicts ON coalesce(text, '') = scored_text)
