-- include: operators/revenue_by_truck
