WITH
-- include: scored_incoming
SELECT message_id, label_index, log_score FROM scored
