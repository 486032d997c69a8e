WITH texts AS (FROM labelled_texts),
settings AS (SELECT 0 AS variant, 2048 AS width),
-- include: features
SELECT example_id, bucket, tf AS term_count FROM texts JOIN features USING (text)
