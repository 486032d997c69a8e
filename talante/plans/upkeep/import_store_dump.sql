WITH
-- include: merged_log
SELECT * FROM merged
