-- Most trips under way at once per service, pickup borough and day: at each moment at which
-- a day begins or a trip starts, count the trips begun and not yet ended.
SELECT service_type, pickup_borough, trip_date, CAST(-min(best).less AS BIGINT) AS peak_trips, min(best).moment AS peak_from
FROM (
    SELECT service_type, pickup_borough, CAST(moment AS DATE) AS trip_date,
           struct_pack(less := -sum(change) OVER (PARTITION BY service_type, pickup_borough ORDER BY moment), moment := moment) AS best,
           sum(change) OVER (PARTITION BY service_type, pickup_borough ORDER BY moment) AS under_way
    FROM (
        SELECT service_type, pickup_borough, moment, sum(change) AS change
        FROM (
            SELECT service_type, pickup_borough, pickup_datetime AS moment, 1 AS change FROM all_service_trips WHERE dropoff_datetime > pickup_datetime
            UNION ALL
            SELECT service_type, pickup_borough, dropoff_datetime, -1 FROM all_service_trips WHERE dropoff_datetime > pickup_datetime
            UNION ALL
            SELECT DISTINCT service_type, pickup_borough, unnest(generate_series(
                date_trunc('day', pickup_datetime)::TIMESTAMP, dropoff_datetime - INTERVAL 1 MICROSECOND, INTERVAL 1 DAY)), 0
            FROM all_service_trips WHERE dropoff_datetime > pickup_datetime
        ) AS changes
        GROUP BY ALL
    ) AS moments
) AS running
WHERE under_way > 0
GROUP BY ALL
