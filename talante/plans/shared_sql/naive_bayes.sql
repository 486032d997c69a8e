-- A model per row of settings(variant, width, smoothing), fitted on examples(variant, text, label)
-- and applied to subjects(variant, text), with counts from features(variant, text, bucket, tf).
classes AS (
    SELECT
        variant, label, width, smoothing, n,
        sum(n) OVER whole AS corpus_size,
        (row_number() OVER (PARTITION BY variant ORDER BY n DESC, label) - 1)::INT AS label_index,
        ln((n + smoothing) / sum(n + smoothing) OVER whole) AS log_prior
    FROM (SELECT variant, label, count(*) AS n FROM examples GROUP BY ALL)
    JOIN settings USING (variant)
    WINDOW whole AS (PARTITION BY variant)
), class_counts AS (
    SELECT variant, label, bucket, sum(tf) AS tf, count(*) AS holders
    FROM examples JOIN features USING (variant, text)
    GROUP BY ALL
), weighted AS (
    SELECT
        *,
        sum(coalesce(holders, 0)) OVER (PARTITION BY variant, bucket)::BIGINT AS doc_freq,
        ln((corpus_size + 1) / (doc_freq + 1)) AS idf,
        coalesce(tf, 0) * idf AS mass
    FROM (SELECT *, unnest(range(width))::INT AS bucket FROM classes)
    LEFT JOIN class_counts USING (variant, label, bucket)
), parameters AS (
    SELECT
        variant, label, bucket, label_index, doc_freq, idf, log_prior,
        ln((mass + smoothing) / (sum(mass) OVER (PARTITION BY variant, label) + smoothing * width))
            AS log_likelihood
    FROM weighted
), distinct_subjects AS (
    SELECT DISTINCT variant, coalesce(text, '') AS text FROM subjects
), evidence AS (
    SELECT variant, text, label, sum(tf * idf * log_likelihood) AS evidence
    FROM distinct_subjects
    JOIN features USING (variant, text)
    JOIN parameters USING (variant, bucket)
    GROUP BY ALL
), log_scores AS (
    SELECT
        variant, text, label, label_index,
        log_prior + coalesce(evidence, 0) AS log_score,
        log_score - max(log_score) OVER (PARTITION BY variant, text) AS lag
    FROM distinct_subjects
    JOIN classes USING (variant)
    LEFT JOIN evidence USING (variant, text, label)
), posteriors AS (
    SELECT
        variant, text AS scored_text, label, label_index, log_score,
        exp(lag) / sum(exp(lag)) OVER (PARTITION BY variant, text) AS posterior,
        row_number() OVER (
            PARTITION BY variant, text
            ORDER BY round(lag / (1 + abs(log_score)), 12) DESC, label_index
        ) AS place
    FROM log_scores
), verdicts AS (
    SELECT
        variant, scored_text, label AS predicted_label, label_index, log_score,
        posterior AS confidence
    FROM posteriors
    WHERE place = 1
)
