WITH rules (verdict, rule_host, rule_path) AS (
    VALUES
        ('allow', 'com', '/'),
        ('block', 'example.com', '/en/'),
        ('allow', 'www.example.com', '/en/'),
        ('block', 'net', '/es/'),
        ('block', 'net', '/fr/')
), addresses AS (
    SELECT
        page_id,
        split_part(split_part(if(contains(url, '://'), url[strpos(url, '://') + 3:], ''), '#', 1), '?', 1)
            AS address
    FROM pages
), parts AS (
    SELECT
        page_id,
        translate(
            split_part(address, '/', 1), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
        ) AS host,
        if(contains(address, '/'), address[strpos(address, '/'):], '') AS path
    FROM addresses
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict
FROM parts
LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
