WITH
-- include: scored_incoming
, duels AS MATERIALIZED (
    SELECT scored_text, predicted_label, p.label AS runner_up, v.log_score - p.log_score AS margin
    FROM verdicts v LEFT JOIN (FROM posteriors WHERE place = 2) p USING (scored_text)
), arguments AS MATERIALIZED (
    SELECT *, (hash % 2048)::INT AS bucket
    FROM duels JOIN terms ON scored_text = text JOIN hashes USING (term)
), reasons AS (
    SELECT scored_text, first(term ORDER BY
        round(occurrences * w.idf * (w.log_likelihood - r.log_likelihood), 9) DESC, term
    ) AS top_term
    FROM arguments a
    LEFT JOIN parameters w ON w.label = predicted_label AND w.bucket = a.bucket
    LEFT JOIN parameters r ON r.label = runner_up AND r.bucket = a.bucket
    WHERE runner_up IS NOT NULL
    GROUP BY ALL
)
SELECT message_id, predicted_label, runner_up, margin, top_term
FROM comments JOIN duels ON coalesce(text, '') = scored_text LEFT JOIN reasons USING (scored_text)
