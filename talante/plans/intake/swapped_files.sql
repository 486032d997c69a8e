WITH
-- include: gradable
SELECT
    file_name,
    min(arrived_at) AS arrived_at,
    count(*) AS records,
    count(*) FILTER (
        label NOT IN (SELECT label FROM complete)
        AND (text IS NULL OR text IN (SELECT label FROM complete))
    ) AS swapped_records
FROM incoming_texts
GROUP BY file_name
HAVING swapped_records > records / 2
