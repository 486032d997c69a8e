SELECT if(count(*) = 0, 0, avg(confidence)) AS avg_confidence FROM prediction_log
