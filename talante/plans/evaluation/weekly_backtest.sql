WITH
-- include: gradable
, weekly AS (
    SELECT text, label, date_trunc('week', timezone('UTC', arrived_at))::DATE AS week_start
    FROM gradable
),
-- The model of a week before all others is the frozen one.
settings AS (
    SELECT variant, 2048 AS width, 1::DOUBLE AS smoothing
    FROM (SELECT week_start AS variant FROM weekly UNION SELECT DATE '-infinity')
),
examples AS (
    SELECT variant, text, label FROM complete, settings
    UNION ALL
    SELECT variant, text, label FROM weekly JOIN settings ON week_start < variant
    WHERE text IS NOT NULL
),
subjects AS (SELECT unnest([week_start, DATE '-infinity']) AS variant, * FROM weekly),
-- include: variants
SELECT
    week_start,
    count(*) FILTER (variant = week_start) AS texts,
    count(*) FILTER (variant < week_start AND label = predicted_label) AS frozen_correct,
    count(*) FILTER (variant = week_start AND label = predicted_label) AS retrained_correct
FROM scored
GROUP BY ALL
