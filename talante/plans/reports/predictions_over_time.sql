WITH
-- include: dated_log
SELECT
    grain,
    timezone('UTC', date_trunc(grain, utc)::TIMESTAMP) AS period_start,
    predicted_label,
    count(*) AS predictions,
    avg(confidence) AS avg_confidence
FROM (SELECT *, unnest(['hour', 'day', 'week', 'month']) AS grain FROM log WHERE utc IS NOT NULL)
GROUP BY ALL
