WITH
-- include: requests
SELECT request_id, outcome, text FROM requests
