-- include: operators/paid_more_than_boss
