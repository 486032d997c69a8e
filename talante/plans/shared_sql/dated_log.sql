-- The log with each write time on the UTC calendar.
log AS (
    SELECT
        *,
        timezone('UTC', scored_at) AS utc,
        utc::DATE AS scored_on,
        date_trunc('week', utc)::DATE AS week_start
    FROM prediction_log
)
