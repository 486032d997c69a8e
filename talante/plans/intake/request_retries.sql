WITH timed AS (
    SELECT
        timezone('UTC', received_at)::DATE AS received_on,
        body IS NOT NULL AND received_at - to_minutes(10)
            <= lag(received_at) OVER (PARTITION BY body ORDER BY received_at) AS is_retry
    FROM (SELECT DISTINCT * FROM scoring_requests)
)
SELECT
    received_on,
    count(*) AS requests,
    count(*) FILTER (is_retry) AS retries,
    retries / requests AS retry_share
FROM timed
GROUP BY received_on
