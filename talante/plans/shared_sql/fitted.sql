-- The default model of the labelled texts, with nothing to score.
comments AS (SELECT '' AS text WHERE false),
-- include: corpus_model
