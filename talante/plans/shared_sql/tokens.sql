-- From texts(text): each distinct text, null as '', at every step of cleaning.
-- DuckDB lower-cases a dotted capital I without its dot, unlike Unicode.
cleaned AS (
    SELECT
        text,
        lower(replace(text, 'İ', 'i' || chr(775))) AS lowered,
        regexp_replace(lowered, 'http[^\x09-\x0D\x1C-\x1F\x{85}\p{Z}]+', ' ', 'g') AS without_links,
        regexp_extract_all(without_links, '[a-záéíóúñü]+') AS tokens
    FROM (SELECT DISTINCT coalesce(text, '') AS text FROM texts)
)
