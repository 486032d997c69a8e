-- The log's bursts of writes, and those that repeat an earlier one within half an hour.
numbered_writes AS (
    SELECT *, count(*) FILTER (pause > 2000) OVER (ORDER BY scored_at) AS burst
    FROM (
        SELECT *, epoch_us(scored_at) - epoch_us(lag(scored_at) OVER (ORDER BY scored_at)) AS pause
        FROM prediction_log
        WHERE scored_at IS NOT NULL
    )
), bursts AS (
    SELECT
        burst,
        min(scored_at) AS replayed_at,
        count(*) AS surplus,
        list_sort(list({'t': text, 'l': predicted_label, 'c': confidence})) AS content
    FROM numbered_writes
    GROUP BY burst
), replays AS (
    SELECT *, lag(replayed_at) OVER (PARTITION BY content ORDER BY replayed_at) AS first_written_at
    FROM bursts
    WHERE surplus > 1
    QUALIFY first_written_at >= replayed_at - to_minutes(30)
)
