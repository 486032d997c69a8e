SELECT count(*) AS total FROM prediction_log
