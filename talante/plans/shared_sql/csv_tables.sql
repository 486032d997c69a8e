-- The records of the corpus files by header, and of the stream files by position.
csv_files AS (
    SELECT 'corpus' AS kind, file_id, csv_text FROM corpus_files
    UNION ALL
    SELECT 'stream', file_id, csv_text FROM stream_files
),
-- include: csv_records
, layouts AS (
    SELECT
        file_id,
        fields AS header,
        list_transform(fields, lambda name: lower(name)) AS lowered,
        coalesce(list_position(lowered, 'texto'), 1) AS text_at,
        coalesce(list_position(lowered, 'sentimiento'), 2) AS label_at,
        text_at <> label_at AND label_at <= len(fields) AS usable
    FROM csv_records
    WHERE kind = 'corpus' AND number = 1
), corpus_records AS (
    SELECT
        file_id,
        if(usable, fields[text_at], NULL) AS text,
        if(usable, fields[label_at], NULL) AS label
    FROM csv_records JOIN layouts USING (file_id)
    WHERE kind = 'corpus' AND number > 1
), stream_records AS (
    SELECT file_id, fields[1] AS text, fields[2] AS label
    FROM csv_records
    WHERE kind = 'stream' AND number > 1
)
