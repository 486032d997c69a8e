WITH texts AS (FROM incoming_texts),
-- include: tokens
, stop_list AS (SELECT coalesce(list(lower(word)), []) AS words FROM stop_words)
SELECT message_id, tokens, list_filter(tokens, lambda w: NOT list_contains(words, w)) AS terms
FROM texts t JOIN cleaned c ON coalesce(t.text, '') = c.text, stop_list
