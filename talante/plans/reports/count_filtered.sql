SELECT count(*) AS total FROM prediction_log WHERE predicted_label = 'negativo'
