SELECT * FROM prediction_log WHERE predicted_label = 'negativo'
