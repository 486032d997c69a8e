WITH
-- include: graded
SELECT
    c.label,
    count(*) FILTER (s.label = c.label) AS actual,
    count(*) FILTER (predicted_label = c.label) AS predicted,
    count(*) FILTER (s.label = predicted_label) AS correct,
    correct / nullif(predicted, 0) AS label_precision,
    correct / nullif(actual, 0) AS label_recall,
    2 * correct / nullif(actual + predicted, 0) AS f1
FROM classes c LEFT JOIN scored s ON c.label IN (s.label, predicted_label)
GROUP BY c.label
