-- The stored yellow layouts hold the repaired epoch trips.
SELECT * FROM repair_epoch_trips
