SELECT
    label,
    (row_number() OVER (ORDER BY count(*) DESC, label) - 1)::INT AS label_index,
    count(*) AS examples,
    (count(*) + 1) / sum(count(*) + 1) OVER () AS prior
FROM labelled_texts
WHERE text IS NOT NULL AND label IS NOT NULL
GROUP BY label
