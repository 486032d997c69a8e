WITH
-- include: scored_incoming
SELECT message_id, text, predicted_label, confidence FROM scored
