-- Distinct yellow vendors picked up 2022-01-21 to 2022-01-28.
SELECT DISTINCT VendorID
FROM repair_epoch_trips
WHERE CAST(tpep_pickup_datetime AS DATE) BETWEEN DATE '2022-01-21' AND DATE '2022-01-28'
