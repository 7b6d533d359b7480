SELECT * FROM period_stats
