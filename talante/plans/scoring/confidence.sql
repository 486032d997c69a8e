WITH
-- include: scored_incoming
SELECT message_id, confidence FROM scored
