WITH
-- include: scored_incoming
SELECT message_id, predicted_label FROM scored
