WITH
-- include: scored_incoming
SELECT
    message_id,
    p.label,
    log_score,
    if(posterior < 1e-300, 0, posterior) AS posterior,
    place = 1 AS is_predicted
FROM comments JOIN posteriors p ON coalesce(text, '') = scored_text
