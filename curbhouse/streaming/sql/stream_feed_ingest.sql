WITH judged AS (
    SELECT DISTINCT message_id, order_id, received_at > sent_at + INTERVAL 24 HOUR AS is_late,
           CASE WHEN order_id IS NULL THEN 'no_order_id'
                WHEN voided THEN NULL
                WHEN order_date IS NULL THEN 'no_date'
                WHEN order_time SIMILAR TO '([01]\d|2[0-3]):[0-5]\d:[0-5]\d' THEN NULL
                ELSE 'bad_time' END AS reject_reason
    FROM order_feed
)
SELECT message_id, order_id, if(reject_reason IS NULL, 'landed', 'quarantine') AS destination,
       reject_reason, is_late
FROM judged
