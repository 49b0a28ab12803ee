-- Green trips whose fare is exactly zero.
SELECT CAST(count(*) FILTER (WHERE fare_amount = 0) AS BIGINT) AS zero_fares
FROM green_tripdata
