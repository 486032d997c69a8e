-- include: terms
,
-- include: hashes
-- Term counts per bucket under each row of settings(variant, width).
, features AS (
    SELECT variant, text, (hash % width)::INT AS bucket, sum(occurrences)::BIGINT AS tf
    FROM terms JOIN hashes USING (term), settings
    GROUP BY ALL
)
