SELECT * EXCLUDE (grain, restaurant_name, month) FROM period_stats WHERE grain = 'total_year'
