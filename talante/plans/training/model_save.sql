WITH
-- include: fitted
SELECT
    1 AS model_version,
    label,
    n::DOUBLE AS texts,
    coalesce(sum(tf), 0)::DOUBLE AS terms,
    count(bucket)::INT AS buckets_used
FROM classes LEFT JOIN class_counts USING (label)
GROUP BY label, n
