-- Raw green trips meeting each cleaning predicate, and all rows.
SELECT CAST(count(*) FILTER (WHERE VendorID IS NULL) AS BIGINT) AS null_vendor,
       CAST(count(*) FILTER (WHERE passenger_count = 0) AS BIGINT) AS zero_passengers,
       CAST(count(*) FILTER (WHERE trip_distance = 0) AS BIGINT) AS zero_distance,
       CAST(count(*) AS BIGINT) AS rows
FROM green_tripdata
