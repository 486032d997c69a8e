-- The log after upserting the last valid line of each id in the dump.
documents AS (
    SELECT line_id, if(json_valid(json_line), json_line, NULL) AS d FROM store_dump
), imported AS (
    SELECT
        d ->> '/_id/$oid' AS prediction_id,
        if(json_type(d, '/texto_original') = 'VARCHAR', d ->> '/texto_original', NULL) AS text,
        if(json_type(d, '/sentimiento_predicho') = 'VARCHAR', d ->> '/sentimiento_predicho', NULL)
            AS predicted_label,
        if(json_type(d, '/confianza') IN ('DOUBLE', 'BIGINT', 'UBIGINT'), d ->> '/confianza', NULL)
            ::DOUBLE AS confidence,
        try_cast(d ->> '/timestamp/$date' AS TIMESTAMPTZ) AS scored_at
    FROM documents
    WHERE json_type(d, '/_id/$oid') = 'VARCHAR'
    QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY line_id DESC) = 1
), merged AS (
    SELECT *, 'dump' AS origin FROM imported
    UNION ALL
    SELECT *, 'log' FROM prediction_log ANTI JOIN imported USING (prediction_id)
)
