-- Every incoming text with its verdict.
comments AS (FROM incoming_texts),
-- include: corpus_model
