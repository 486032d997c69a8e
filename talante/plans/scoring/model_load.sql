WITH
-- include: scored_incoming
SELECT message_id, predicted_label, confidence FROM scored
