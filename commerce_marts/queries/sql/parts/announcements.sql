-- The notifications that name a file.
SELECT event_id, make_timestamp(epoch_us(event_time)) AS event_time,
       url_decode(replace(encoded, '+', ' ')) AS object_key
FROM (
    SELECT *, if(json_valid(payload), payload, '{}')->>'$.Records[0].s3.object.key' AS encoded
    FROM arrival_events
)
WHERE encoded IS NOT NULL
