WITH texts AS (SELECT text FROM incoming_texts UNION SELECT text FROM labelled_texts),
-- include: terms
, known AS (
    SELECT DISTINCT term, true AS is_known
    FROM labelled_texts JOIN terms USING (text)
    WHERE label IS NOT NULL
), daily AS (
    SELECT
        timezone('UTC', arrived_at)::DATE AS arrived_on,
        count(DISTINCT message_id) AS texts,
        count(*) FILTER (term IS NULL) AS texts_without_terms,
        coalesce(sum(occurrences), 0)::BIGINT AS terms,
        coalesce(sum(occurrences) FILTER (is_known IS NULL), 0)::BIGINT AS unknown_terms,
        count(DISTINCT term) FILTER (is_known IS NULL) AS distinct_unknown_terms
    FROM incoming_texts LEFT JOIN terms USING (text) LEFT JOIN known USING (term)
    GROUP BY ALL
)
SELECT *, unknown_terms / nullif(terms, 0) AS unknown_share FROM daily
