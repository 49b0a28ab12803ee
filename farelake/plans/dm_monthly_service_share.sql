-- Each service's trips and share of trips per pickup month and borough.
SELECT CAST(date_trunc('month', pickup_datetime) AS TIMESTAMP) AS pickup_month,
       pickup_borough, service_type, COUNT(*) AS total_monthly_trips,
       COUNT(*) / CAST(SUM(COUNT(*)) OVER (
           PARTITION BY date_trunc('month', pickup_datetime), pickup_borough) AS DOUBLE)
           AS trip_share
FROM all_service_trips
GROUP BY date_trunc('month', pickup_datetime), pickup_borough, service_type
