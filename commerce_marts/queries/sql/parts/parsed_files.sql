-- The landed files with their elements. DuckDB alone would accept trailing commas and NaN.
WITH checked AS (
    SELECT *, json_valid(body) AND NOT regexp_matches(
        regexp_replace(body, '"(?:[^"\\]|\\.)*"', '""', 'g'), '(?i),\s*[\]}]|nan|inf'
    ) AS is_json
    FROM order_files
)
SELECT *, json_extract(if(is_json, body, 'null'), '$[*]') AS elements
FROM checked
