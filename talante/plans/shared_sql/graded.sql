-- include: gradable
, comments AS (FROM gradable),
-- include: corpus_model
