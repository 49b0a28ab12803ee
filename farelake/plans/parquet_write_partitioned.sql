-- The lake folder read back holds exactly the cleaned green trips, once each.
SELECT * FROM clean_green_trips
