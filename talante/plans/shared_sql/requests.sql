-- Each distinct request with its outcome. DuckDB's own check lets trailing commas and NaN through.
bodies AS (
    SELECT DISTINCT request_id, received_at, CASE
        WHEN json_valid(body) AND NOT regexp_matches(
            regexp_replace(body, '"([^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[}\]]|nan|inf')
        THEN body END AS document
    FROM scoring_requests
), last_values AS (
    SELECT request_id, arg_max(e.type, e.id) AS kind, arg_max(e.value, e.id) ->> '$' AS content
    FROM bodies, json_each(document) e
    WHERE e.key = 'texto'
    GROUP BY ALL
), requests AS (
    SELECT request_id, received_at, CASE
            WHEN document IS NULL THEN 'malformed'
            WHEN json_type(document) <> 'OBJECT' THEN 'not_object'
            WHEN kind IS NULL OR kind = 'NULL' THEN 'missing'
            WHEN kind <> 'VARCHAR' THEN 'not_string'
            WHEN content = '' THEN 'empty'
            ELSE 'accepted'
        END AS outcome,
        if(outcome = 'accepted', content, NULL) AS text
    FROM bodies LEFT JOIN last_values USING (request_id)
)
