WITH corpus AS (SELECT text, lang AS label FROM documents),
comments AS (SELECT doc_id, text FROM documents),
-- include: default_model
SELECT doc_id, predicted_label, confidence, log_score FROM scored
