-- include: tokens
-- How often each text holds each token that is not a stop word.
, terms AS (
    SELECT text, term, count(*) AS occurrences
    FROM (SELECT text, unnest(tokens) AS term FROM cleaned)
    WHERE term NOT IN (SELECT lower(word) FROM stop_words)
    GROUP BY ALL
)
