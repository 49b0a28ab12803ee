-- The month-by-month loaded fact holds exactly the trip fact.
SELECT * FROM fact_trips
