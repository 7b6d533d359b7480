SELECT * EXCLUDE (grain, month) FROM period_stats WHERE grain = 'restaurant_year'
