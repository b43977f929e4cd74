WITH
-- include: sources/shared_deliveries
SELECT drop_id, line_no, readable[1]::BIGINT AS order_id, readable[2]::DATE AS order_date,
       written[3] AS order_time, written[4] AS order_type, readable[5]::INT AS points,
       readable[6]::BIGINT AS customer_id,
       len([n FOR n IN [1, 2, 5, 6] IF written[n] IS NOT NULL AND readable[n] IS NULL])::INT
           AS unreadable_fields
FROM loadable_rows
WHERE table_name = 'truck_orders'
