WITH
-- include: csv_tables
SELECT * FROM corpus_records WHERE text IS NOT NULL AND label IS NOT NULL
