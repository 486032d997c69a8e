WITH
-- include: requests
SELECT
    timezone('UTC', received_at)::DATE AS received_on,
    count(*) AS requests,
    count(*) FILTER (outcome <> 'accepted') AS rejected,
    rejected / count(*) AS rejected_share
FROM requests
GROUP BY received_on
