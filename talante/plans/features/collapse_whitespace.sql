SELECT
    message_id,
    trim(regexp_replace(text, '[\x09-\x0D\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g'), ' ') AS collapsed
FROM incoming_texts
