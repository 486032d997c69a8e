WITH
-- include: requests
, comments AS (FROM requests WHERE outcome = 'accepted'),
-- include: corpus_model
SELECT request_id, 200 AS status, text, predicted_label, confidence FROM scored
UNION ALL
SELECT request_id, 400, NULL, NULL, NULL FROM requests WHERE outcome <> 'accepted'
