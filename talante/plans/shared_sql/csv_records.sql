-- From csv_files(kind, file_id, csv_text): the fields of each record, numbered from 1 per file.
csv_lines AS (
    SELECT kind, file_id, list_filter(
        list_transform(
            regexp_extract_all(regexp_replace(csv_text, '^\x{FEFF}', ''), '("[^"]*"|[^"\n])+'),
            lambda line: regexp_replace(line, '\r$', '')),
        lambda line: line <> '') AS lines
    FROM csv_files
), csv_records AS (
    SELECT kind, file_id, number, list_transform(
        regexp_extract_all(line || ',', '((?:"[^"]*"|[^",])*),', 1),
        lambda f: nullif(if(f[1] = '"', replace(f[2:-2], '""', '"'), f), '')) AS fields
    FROM (
        SELECT kind, file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
        FROM csv_lines
    )
)
