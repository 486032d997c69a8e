WITH texts AS (FROM incoming_texts),
-- include: tokens
SELECT
    message_id,
    regexp_replace(without_links, '[^a-záéíóúñü\x09-\x0D\x1C-\x1F\x{85}\p{Z}]', ' ', 'g')
        AS letters_only
FROM texts t JOIN cleaned c ON coalesce(t.text, '') = c.text
