WITH texts AS (FROM prediction_log),
-- include: terms
SELECT
    term,
    count(*) AS mentions,
    count(*) FILTER (predicted_label = 'positivo') AS positives,
    count(*) FILTER (predicted_label = 'negativo') AS negatives,
    (positives - negatives) / mentions AS net_sentiment
FROM texts JOIN terms USING (text)
GROUP BY term
HAVING mentions >= 5
