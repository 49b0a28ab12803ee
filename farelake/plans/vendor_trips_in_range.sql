-- Vendor 1's yellow trips picked up 2022-01-21 to 2022-01-28.
SELECT CAST(count(*) AS BIGINT) AS trips
FROM repair_epoch_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2022-01-21' AND DATE '2022-01-28'
  AND VendorID = 1
