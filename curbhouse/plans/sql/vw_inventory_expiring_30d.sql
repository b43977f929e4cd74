-- include: operators/inventory_expiring_30d
