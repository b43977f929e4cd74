WITH reports(report, truck, item, amount, tally) AS (
    SELECT 'revenue', restaurant_name, NULL, total_revenue, order_count FROM (
        -- include: operators/revenue_by_truck
    )
    UNION ALL SELECT 'top_items', truck, item, qty, NULL FROM (
        -- include: operators/top_items_per_truck
    )
    UNION ALL SELECT 'expiring', restaurant_name, NULL, expiring_item_count, NULL FROM (
        -- include: operators/inventory_expiring_30d
    )
    UNION ALL SELECT 'pay_anomalies', truck_name, NULL, employees_paid_more_than_boss, NULL FROM (
        -- include: operators/paid_more_than_boss
    )
    UNION ALL SELECT 'loyalty', truck, NULL, pct_not_enrolled, total_customers FROM (
        -- include: operators/loyalty_enrollment
    )
)
SELECT *, rank() OVER (
    PARTITION BY report, if(report = 'top_items', truck, '') ORDER BY amount DESC NULLS LAST
) AS place
FROM reports
