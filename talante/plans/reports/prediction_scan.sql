SELECT * FROM prediction_log
