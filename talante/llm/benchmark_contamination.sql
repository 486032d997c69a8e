WITH texts AS (
    SELECT doc_id, NULL AS item_id, true AS is_document, text FROM documents
    UNION ALL
    SELECT NULL, item_id::VARCHAR, false, text FROM benchmark
), split AS (
    SELECT
        * EXCLUDE (text),
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
), windows AS (
    SELECT
        item_id,
        least(len(words), 10) AS size,
        unnest([array_to_string(words[i:i + 9], ' ') FOR i IN range(1, greatest(len(words) - 8, 2))])
            AS passage
    FROM split
    WHERE NOT is_document AND len(words) > 0
), document_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
    WHERE is_document
), following AS (
    SELECT
        doc_id,
        place,
        list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING)
            AS words
    FROM document_words
), passages AS (
    SELECT doc_id, place, size, array_to_string(words[:size], ' ') AS passage
    FROM following, (SELECT DISTINCT size FROM windows)
), hits AS (
    SELECT
        doc_id,
        count(DISTINCT hit) AS n_hit,
        count(DISTINCT item_id) AS n_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM (
        SELECT doc_id, item_id, unnest(range(place, place + size)) AS hit
        FROM passages
        JOIN windows USING (size, passage)
    )
    GROUP BY doc_id
)
SELECT
    doc_id,
    len(words) AS n_words,
    coalesce(n_hit, 0) AS n_hit,
    coalesce(n_items, 0) AS n_items,
    sha256(coalesce(items, '')) AS items_sha256,
    n_hit IS NOT NULL AS contaminated
FROM split
LEFT JOIN hits USING (doc_id)
WHERE is_document
