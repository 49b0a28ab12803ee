-- Rows per pickup-date partition of the partitioned yellow table.
SELECT 'yellow_tripdata_partitioned' AS table_name,
       COALESCE(strftime(d, '%Y%m%d'), '__NULL__') AS partition_id,
       CAST(count(*) AS BIGINT) AS total_rows
FROM (SELECT CAST(tpep_pickup_datetime AS DATE) AS d FROM repair_epoch_trips) AS dated
GROUP BY 2
ORDER BY 3 DESC, 2
