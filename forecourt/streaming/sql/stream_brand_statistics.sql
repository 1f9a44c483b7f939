SELECT * FROM brand_stats
