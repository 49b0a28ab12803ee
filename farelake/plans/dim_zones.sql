-- Zone dimension: every lookup row, 'Boro' replaced by 'Green' in the service zone.
SELECT CAST(locationid AS BIGINT) AS locationid, borough, zone,
       replace(service_zone, 'Boro', 'Green') AS service_zone
FROM taxi_zone_lookup
