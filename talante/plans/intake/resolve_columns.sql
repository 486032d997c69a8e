WITH
-- include: csv_tables
, counts AS (
    SELECT file_id, count(*) AS records, count(text || label) AS complete_records
    FROM corpus_records
    GROUP BY ALL
)
SELECT
    file_id,
    header[text_at] AS text_column,
    header[label_at] AS label_column,
    coalesce(usable, false) AS usable,
    coalesce(records, 0) AS records,
    coalesce(complete_records, 0) AS complete_records
FROM corpus_files LEFT JOIN layouts USING (file_id) LEFT JOIN counts USING (file_id)
