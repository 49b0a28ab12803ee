-- The warehouse table holds exactly the cleaned green trips.
SELECT * FROM clean_green_trips
