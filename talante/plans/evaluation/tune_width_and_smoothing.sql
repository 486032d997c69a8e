WITH
-- include: gradable
, settings AS (
    SELECT width || '/' || smoothing AS variant, width, smoothing::DOUBLE AS smoothing
    FROM unnest([512, 2048, 32768]) w(width), unnest([0.1, 1, 10]) s(smoothing)
),
examples AS (SELECT variant, text, label FROM complete, settings),
subjects AS (SELECT variant, text, label FROM gradable, settings),
-- include: variants
SELECT
    width,
    smoothing::DECIMAL(3, 1) AS smoothing,
    count(label) AS texts,
    count(*) FILTER (label = predicted_label) AS correct,
    row_number() OVER (ORDER BY correct DESC, width, smoothing) = 1 AS best
FROM settings LEFT JOIN scored USING (variant)
GROUP BY width, smoothing
