-- For-hire trips and shared-ride share per pickup zone, month and base.
SELECT pickup_zone, CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS pickup_month,
       dispatching_base_num, COUNT(*) AS total_monthly_trips,
       CAST(COUNT(*) FILTER (WHERE sr_flag = 1) AS DOUBLE) / COUNT(*) AS shared_ride_share
FROM fact_trips_fhv
GROUP BY 1, 2, 3
