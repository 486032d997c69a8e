WITH
-- include: csv_tables
, corpus AS (FROM corpus_records),
comments AS (SELECT '' AS text WHERE false),
-- include: default_model
SELECT label, bucket, label_index, idf, log_prior, log_likelihood FROM parameters
