WITH
-- include: fitted
SELECT label, bucket, label_index, idf, log_prior, log_likelihood FROM parameters
