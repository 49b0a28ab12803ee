-- Monthly zone revenue: per pickup zone name, pickup month and service.
SELECT pickup_zone AS revenue_zone,
       CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS revenue_month,
       service_type,
       CAST(SUM(fare_amount) AS DECIMAL(38, 9)) AS revenue_monthly_fare,
       CAST(SUM(extra) AS DECIMAL(38, 9)) AS revenue_monthly_extra,
       CAST(SUM(mta_tax) AS DECIMAL(38, 9)) AS revenue_monthly_mta_tax,
       CAST(SUM(tip_amount) AS DECIMAL(38, 9)) AS revenue_monthly_tip_amount,
       CAST(SUM(tolls_amount) AS DECIMAL(38, 9)) AS revenue_monthly_tolls_amount,
       CAST(SUM(ehail_fee) AS DECIMAL(38, 9)) AS revenue_monthly_ehail_fee,
       CAST(SUM(improvement_surcharge) AS DECIMAL(38, 9)) AS revenue_monthly_improvement_surcharge,
       CAST(SUM(total_amount) AS DECIMAL(38, 9)) AS revenue_monthly_total_amount,
       CAST(COUNT(tripid) AS BIGINT) AS total_monthly_trips,
       CAST(AVG(passenger_count) AS DOUBLE) AS avg_monthly_passenger_count,
       CASE WHEN COUNT(trip_distance) > 0
            THEN CAST(SUM(trip_distance) AS DOUBLE) / COUNT(trip_distance) END
           AS avg_monthly_trip_distance
FROM fact_trips
GROUP BY 1, 2, 3
