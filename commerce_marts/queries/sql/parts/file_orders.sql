-- One flat row for each order that loading the landed files stores.
WITH documents AS (
    SELECT object_key, has_items, element,
           element->>'order_id' AS order_id, element->>'order_timestamp' AS order_timestamp,
           {'customer_id': element->>'$.customer.customer_id',
            'country': element->>'$.customer.country',
            'segment': element->>'$.customer.segment'} AS customer,
           {'method': element->>'$.payment.method',
            'status': element->>'$.payment.status'} AS payment,
           element->>'sales_channel' AS sales_channel, element->>'order_total' AS order_total,
           element->>'currency' AS currency, element->>'order_note' AS order_note,
           json_extract(element, '$.items[*]') AS items
    FROM (SELECT *, unnest(elements) AS element FROM {{parts/validated_files}} WHERE status = 'ok')
)
FROM {{parts/flat_documents}}
