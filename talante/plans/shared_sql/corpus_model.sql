-- The default model of the labelled texts, applied to comments(text).
corpus AS (FROM labelled_texts),
-- include: default_model
