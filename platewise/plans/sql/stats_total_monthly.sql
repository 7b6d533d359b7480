SELECT * EXCLUDE (grain, restaurant_name) FROM period_stats WHERE grain = 'total_month'
