WITH files AS (
    SELECT *, row_number() OVER (ORDER BY uploaded_at, object_key) AS place,
           nullif(first(object_key) OVER (PARTITION BY body ORDER BY uploaded_at, object_key),
                  object_key) AS copy_of
    FROM {{parts/parsed_files}}
), held AS (
    SELECT DISTINCT object_key, place, copy_of, element->>'order_id' AS order_id
    FROM (SELECT object_key, place, copy_of, unnest(elements) AS element FROM files)
    WHERE json_type(element, '$.order_id') = 'VARCHAR'
), marked AS (
    SELECT *, place > min(place) OVER (PARTITION BY order_id) AS seen FROM held
)
SELECT object_key, count(*) AS orders, count(*) FILTER (seen) AS seen_before,
       bool_and(seen) AS full_repeat, copy_of
FROM marked
GROUP BY ALL
HAVING bool_or(seen)
