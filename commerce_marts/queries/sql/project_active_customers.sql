WITH RECURSIVE visits AS (
    SELECT DISTINCT customer_id, (order_year - 2025) * 12 + order_month AS visited
    FROM {{parts/orders}}
    WHERE customer_id IS NOT NULL AND order_year <= 2025
), standing AS (
    SELECT customer_id, as_of, least(as_of - max(visited), 3) AS state
    FROM (SELECT *, unnest(range(1, 13)) AS as_of FROM visits)
    WHERE visited <= as_of
    GROUP BY customer_id, as_of
), moves AS (
    SELECT a.state, b.state AS target,
           count(*) / sum(count(*)) OVER (PARTITION BY a.state) AS chance
    FROM standing a JOIN standing b ON b.customer_id = a.customer_id AND b.as_of = a.as_of + 1
    GROUP BY a.state, b.state
), chances AS (
    SELECT state, target,
           if(state IN (SELECT state FROM moves), coalesce(chance, 0), (state = target)::INT)
               AS chance
    FROM (SELECT range AS state, unnest(range(4)) AS target FROM range(4))
    LEFT JOIN moves USING (state, target)
), newcomers AS (
    SELECT count(*) / 12
    FROM (SELECT customer_id FROM visits GROUP BY customer_id HAVING min(visited) >= 1)
), projected(step, state, expected_customers) AS (
    SELECT 0, range::INT, (SELECT count(*) FROM standing WHERE as_of = 12 AND state = range)::DOUBLE
    FROM range(4)
    UNION ALL
    SELECT step + 1, target::INT,
           sum(expected_customers * chance) + if(target = 0, (FROM newcomers), 0)
    FROM projected JOIN chances USING (state)
    WHERE step < 12
    GROUP BY step, target
)
FROM projected
