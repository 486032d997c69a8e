WITH texts AS (FROM incoming_texts),
-- include: tokens
SELECT message_id, lowered FROM texts t JOIN cleaned c ON coalesce(t.text, '') = c.text
