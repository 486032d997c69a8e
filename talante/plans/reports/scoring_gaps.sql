SELECT
    lag(scored_at) OVER (ORDER BY scored_at) AS gap_start,
    scored_at AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT scored_at FROM prediction_log WHERE scored_at IS NOT NULL)
QUALIFY gap_seconds > 3600
