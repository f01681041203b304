WITH RECURSIVE found(object_key, uploaded_at, path, value) AS (
    SELECT * FROM (
        SELECT object_key, uploaded_at, '', unnest(elements) AS element FROM {{parts/parsed_files}}
    ) WHERE json_type(element) = 'OBJECT'
    UNION ALL
    SELECT object_key, uploaded_at, path || child.key, coalesce(child.value, 'null')
    FROM (
        SELECT *, unnest(CASE json_type(value)
            WHEN 'OBJECT' THEN [{'key': '.' || member.key, 'value': member.value}
                                FOR member IN map_entries(value::MAP(VARCHAR, JSON))]
            WHEN 'ARRAY' THEN [{'key': '[]', 'value': entry}
                               FOR entry IN json_extract(value, '$[*]')]
        END) AS child
        FROM found
    )
)
SELECT path[2:] AS path,
       CASE WHEN json_type(value) = 'VARCHAR' THEN 'string'
            WHEN json_type(value) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(json_type(value)) END AS json_type,
       count(*) AS occurrences, count(DISTINCT object_key) AS files,
       make_timestamp(epoch_us(min(uploaded_at))) AS first_uploaded_at
FROM found
WHERE found.path <> ''
GROUP BY ALL
