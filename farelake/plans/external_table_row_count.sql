-- Rows of the yellow epoch lake file.
SELECT CAST(count(*) AS BIGINT) AS rows FROM yellow_tripdata_epoch
