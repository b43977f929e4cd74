-- include: operators/menu_popularity
