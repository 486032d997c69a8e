WITH
-- include: dated_log
SELECT visual, scored_on, predicted_label, prediction_id, text, scored_at, predictions, confidence
FROM (
    SELECT 'distribution' AS visual, predicted_label, count(*) AS predictions
    FROM log
    GROUP BY predicted_label
    UNION ALL BY NAME
    SELECT 'timeline' AS visual, scored_on, predicted_label, count(*) AS predictions
    FROM log
    WHERE scored_on IS NOT NULL
    GROUP BY scored_on, predicted_label
    UNION ALL BY NAME
    (
        SELECT 'latest' AS visual, * FROM prediction_log
        ORDER BY scored_at DESC NULLS LAST, prediction_id DESC
        LIMIT 100
    )
    UNION ALL BY NAME
    SELECT
        'kpi' AS visual, count(*) AS predictions, if(count(*) = 0, 0, avg(confidence)) AS confidence
    FROM log
)
