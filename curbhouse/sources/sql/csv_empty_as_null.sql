WITH
-- include: sources/shared_deliveries
SELECT drop_id, line_no, written[1] AS customer_id, written[2] AS customer_fn,
       written[3] AS customer_ln, written[4] AS loyalty_number, written[5] AS truck_id
FROM loadable_rows
WHERE table_name = 'truck_customers'
