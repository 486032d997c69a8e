-- The terms of examples(text) per bucket.
vocabulary AS (
    SELECT term, (hash % 2048)::INT AS bucket, sum(occurrences) AS n
    FROM examples JOIN terms USING (text) JOIN hashes USING (term)
    GROUP BY ALL
), bucket_contents AS (
    SELECT
        bucket,
        count(*) AS distinct_terms,
        sum(n)::BIGINT AS occurrences,
        first(term ORDER BY n DESC, term) AS top_term,
        max(n) / sum(n) AS top_share
    FROM vocabulary
    GROUP BY ALL
)
