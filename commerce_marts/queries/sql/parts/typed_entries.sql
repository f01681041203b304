-- The rows of a relation named entries, with the fields of its struct item as typed columns.
WITH counted AS (
    SELECT * EXCLUDE (spelled), {{parts/number}} AS quantity
    FROM (SELECT *, item.quantity AS spelled FROM entries)
), priced AS (
    SELECT * EXCLUDE (spelled), {{parts/number}} AS unit_price
    FROM (SELECT *, item.unit_price AS spelled FROM counted)
)
SELECT * EXCLUDE (item, cents), item.product_id AS product_id, item.category AS category,
       if(abs(cents - trunc(cents)) = 0.5, 2 * round(cents * 0.5), round(cents)) / 100 AS line_total
FROM (SELECT *, quantity::DECIMAL(24, 6) * unit_price::DECIMAL(24, 6) * 100 AS cents FROM priced)
