WITH
-- include: scored_incoming
SELECT message_id, bucket, doc_freq, tf * idf AS weight
FROM comments JOIN features USING (text) JOIN parameters USING (bucket)
WHERE label_index = 0
