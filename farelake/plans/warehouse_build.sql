-- The build returns the monthly zone revenue mart.
SELECT * FROM dm_monthly_zone_revenue
