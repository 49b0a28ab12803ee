-- Pickups of 2022 with their provider: taxi vendors as numbers, bases in one spelling.
SELECT * FROM (
    SELECT 'Green' AS service_type, CAST(VendorID AS VARCHAR) AS provider, lpep_pickup_datetime AS pickup FROM green_tripdata
    UNION ALL
    SELECT 'Yellow', CAST(TRY_CAST(regexp_extract(vendor_id, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT) AS VARCHAR), pickup_datetime FROM yellow_tripdata
    UNION ALL
    SELECT 'FHV', upper(regexp_replace(dispatching_base_num, '^\s+|\s+$', '', 'g')), pickup_datetime FROM fhv_tripdata
) AS pickups
WHERE provider <> '' AND year(pickup) = 2022
