WITH
-- include: scored_incoming
SELECT
    file_name,
    count(*) AS texts,
    count(c.label) AS known_labels,
    count(s.label) - count(c.label) AS unknown_labels,
    count(*) FILTER (s.label = predicted_label) AS correct,
    correct / nullif(known_labels, 0) AS accuracy
FROM scored s LEFT JOIN classes c ON s.label = c.label
GROUP BY file_name
