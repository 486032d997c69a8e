SELECT
    file_name,
    min(arrived_at) AS arrived_at,
    count(*) AS records,
    (max(epoch_us(min(arrived_at))) OVER (ORDER BY min(message_id)) - epoch_us(min(arrived_at)))
        / 1e6 AS late_seconds
FROM incoming_texts
GROUP BY file_name
QUALIFY late_seconds > 0
