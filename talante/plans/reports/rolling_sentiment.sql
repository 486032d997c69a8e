WITH
-- include: dated_log
, calendar AS (
    SELECT
        unnest(generate_series(min(scored_on), max(scored_on), INTERVAL 1 DAY))::DATE AS scored_on
    FROM log
), daily AS (
    SELECT
        scored_on,
        count(prediction_id) AS predictions,
        count(*) FILTER (predicted_label = 'positivo')
            - count(*) FILTER (predicted_label = 'negativo') AS net
    FROM calendar LEFT JOIN log USING (scored_on)
    GROUP BY ALL
)
SELECT
    scored_on,
    predictions,
    net / nullif(predictions, 0) AS net_sentiment,
    sum(net) OVER recent / nullif(sum(predictions) OVER recent, 0) AS net_sentiment_7d,
    sum(predictions) OVER (ORDER BY scored_on)::BIGINT AS running_total
FROM daily
WINDOW recent AS (ORDER BY scored_on ROWS 6 PRECEDING)
