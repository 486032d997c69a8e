WITH
-- include: fitted
,
-- include: bucket_contents
, lifts AS (
    SELECT p.label, p.bucket, min(p.log_likelihood - o.log_likelihood) AS lift
    FROM parameters p JOIN parameters o ON p.bucket = o.bucket AND p.label <> o.label
    GROUP BY ALL
)
SELECT
    label,
    row_number() OVER (PARTITION BY label ORDER BY round(lift, 9) DESC, bucket)::INT AS place,
    bucket,
    lift,
    top_term
FROM lifts JOIN bucket_contents USING (bucket)
QUALIFY place <= 25
