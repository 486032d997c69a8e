WITH texts AS (FROM incoming_texts),
-- include: tokens
SELECT message_id, coalesce(array_to_string(tokens, ' '), '') AS clean_text
FROM texts t JOIN cleaned c ON coalesce(t.text, '') = c.text
