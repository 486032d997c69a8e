WITH
-- include: gradable
, dated AS (
    SELECT *, arrived_at >= (SELECT max(arrived_at) FROM incoming_texts) - to_hours(336) AS recent
    FROM gradable
),
settings AS (
    SELECT unnest(['current', 'retrained']) AS variant, 2048 AS width, 1::DOUBLE AS smoothing
),
examples AS (
    SELECT variant, text, label FROM complete, settings
    UNION ALL
    SELECT 'retrained', text, label FROM dated WHERE NOT recent AND text IS NOT NULL
),
subjects AS (SELECT variant, text, label FROM dated, settings WHERE recent),
-- include: variants
, results AS (
    SELECT
        variant AS candidate,
        training_rows,
        count(label) AS texts,
        count(*) FILTER (label = predicted_label) AS correct
    FROM (SELECT variant, count(*) AS training_rows FROM examples GROUP BY ALL)
    LEFT JOIN scored USING (variant)
    GROUP BY ALL
)
SELECT *, correct > (SELECT correct FROM results WHERE candidate = 'current') AS promoted
FROM results
