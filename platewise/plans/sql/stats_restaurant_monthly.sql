SELECT * EXCLUDE (grain) FROM period_stats WHERE grain = 'restaurant_month'
