WITH
-- include: merged_log
SELECT * EXCLUDE (origin) FROM merged
