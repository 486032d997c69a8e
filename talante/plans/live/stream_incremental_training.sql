WITH
-- include: fitted
SELECT label, bucket, idf, log_prior, log_likelihood FROM parameters
