WITH
-- include: dated_log
SELECT
    scored_on,
    count(*) AS predictions,
    count(*) FILTER (confidence = 0) AS failures,
    count(*) - count(text) AS without_text,
    count(*) - count(predicted_label) AS without_label,
    count(*) - count(confidence) AS without_confidence
FROM log
GROUP BY ALL
