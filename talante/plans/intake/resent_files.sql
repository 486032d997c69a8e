WITH files AS (
    SELECT
        file_name,
        min(arrived_at) AS arrived_at,
        count(*) AS records,
        list({'text': text, 'label': label} ORDER BY text, label) AS content
    FROM incoming_texts
    GROUP BY ALL
)
SELECT
    file_name,
    arrived_at,
    records,
    first(file_name) OVER copies AS copy_of,
    (epoch_us(arrived_at) - epoch_us(first(arrived_at) OVER copies)) / 1e6 AS delay_seconds,
    records > 1 AS certain
FROM files
WINDOW copies AS (PARTITION BY content ORDER BY arrived_at, file_name)
QUALIFY copy_of <> file_name
