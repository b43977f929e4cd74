SELECT restaurant_name AS truck, expiring_item_count
FROM (
    -- include: operators/inventory_expiring_30d
)
