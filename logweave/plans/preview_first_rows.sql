-- The first twenty distinct records by broker time.
SELECT CAST(row_number() OVER (ORDER BY msg_time, topic, msg_partition, msg_offset) AS INTEGER) AS pos,
       topic, msg_partition, msg_offset, value
FROM (SELECT DISTINCT topic, msg_partition, msg_offset, decode(value) AS value, msg_time FROM log_records)
ORDER BY pos
LIMIT 20
