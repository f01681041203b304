-- The rows of a relation named documents whose order time is readable.
WITH split AS (
    SELECT *, regexp_extract(
        order_timestamp,
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(\.\d+)?'
            || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
        ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
    ) AS iso,
    if(regexp_full_match(order_timestamp, '[0-9]+'), TRY_CAST(order_timestamp AS HUGEINT), NULL)
        AS digits
    FROM documents
), counted AS (
    SELECT * EXCLUDE (iso, digits), CASE
        WHEN digits < 1000000000000000 THEN digits * 1000
        WHEN digits IS NOT NULL THEN digits // 1000
        ELSE epoch_us(TRY_CAST(trim(iso.day || ' ' || iso.clock) || iso.fraction[:7] AS TIMESTAMP))
            - coalesce(TRY_CAST(iso.hours AS BIGINT) * 60 + TRY_CAST(iso.minutes AS BIGINT), 0)
                * if(iso.sign = '-', -60000000, 60000000)
    END AS micros
    FROM split
), readable AS (
    SELECT * EXCLUDE (micros) REPLACE (make_timestamp(micros::BIGINT) AS order_timestamp)
    FROM counted
    WHERE micros >= epoch_us(TIMESTAMP '1678-01-01') AND micros < epoch_us(TIMESTAMP '2262-01-01')
)
SELECT *, strftime(order_timestamp, '%Y-%m-%d') AS order_date,
       year(order_timestamp)::INT AS order_year, month(order_timestamp)::INT AS order_month
FROM readable
