WITH
-- include: operators/shared_regulars
SELECT * FROM regulars QUALIFY rank() OVER (PARTITION BY truck_id ORDER BY order_count DESC) = 1
