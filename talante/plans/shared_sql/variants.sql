-- Each row of subjects(variant, text) with the verdict of its variant's model.
texts AS (SELECT text FROM examples UNION SELECT text FROM subjects),
-- include: features
,
-- include: naive_bayes
, scored AS (
    SELECT s.*, predicted_label, confidence
    FROM subjects s JOIN verdicts v ON s.variant = v.variant AND coalesce(text, '') = scored_text
)
