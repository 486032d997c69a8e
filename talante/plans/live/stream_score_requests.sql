WITH
-- include: requests
, comments AS (FROM requests WHERE outcome = 'accepted'),
-- include: corpus_model
SELECT request_id, received_at, text, predicted_label, confidence FROM scored
