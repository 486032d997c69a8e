SELECT
    *,
    row_number() OVER (ORDER BY scored_at DESC NULLS LAST, prediction_id DESC)::INT AS list_position
FROM prediction_log
QUALIFY list_position <= 100
