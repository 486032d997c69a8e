WITH subjects AS (
    SELECT ((example_id % 5 + 5) % 5)::INT AS variant, text, label
    FROM labelled_texts
    WHERE text IS NOT NULL AND label IS NOT NULL
),
settings AS (SELECT DISTINCT variant, 2048 AS width, 1::DOUBLE AS smoothing FROM subjects),
examples AS (
    SELECT s.variant, text, label FROM settings s JOIN subjects o ON s.variant <> o.variant
),
-- include: variants
SELECT
    variant AS fold,
    count(*) AS texts,
    count(*) FILTER (label = predicted_label) AS correct,
    correct / count(*) AS accuracy,
    avg(confidence) AS avg_confidence
FROM scored
GROUP BY variant
