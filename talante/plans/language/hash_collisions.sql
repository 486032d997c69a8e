WITH
-- include: fitted
,
-- include: bucket_contents
SELECT
    bucket,
    coalesce(distinct_terms, 0) AS distinct_terms,
    coalesce(occurrences, 0) AS occurrences,
    top_term,
    top_share
FROM (SELECT unnest(range(2048))::INT AS bucket) LEFT JOIN bucket_contents USING (bucket)
