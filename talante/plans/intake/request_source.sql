WITH
-- include: requests
SELECT request_id, received_at, text FROM requests
