-- Distinct records of both access topics with text key and payload.
SELECT DISTINCT topic, msg_partition, msg_offset, decode(msg_key) AS msg_key, decode(value) AS value, msg_time
FROM log_records
WHERE topic IN ('site-access', 'mobile-access')
