-- Silences of more than six hours between successive pickups of a provider in 2022.
SELECT service_type, provider, silent_from, silent_to,
       date_diff('microsecond', silent_from, silent_to) / 3.6e9 AS silent_hours
FROM (
    SELECT service_type, provider, pickup AS silent_from,
           lead(pickup) OVER (PARTITION BY service_type, provider ORDER BY pickup) AS silent_to
    FROM (
        SELECT service_type, provider, pickup FROM pickups_2022
        UNION SELECT service_type, provider, TIMESTAMP '2022-01-01' FROM pickups_2022
        UNION SELECT service_type, provider, TIMESTAMP '2023-01-01' FROM pickups_2022
    ) AS bounded
) AS pairs
WHERE date_diff('microsecond', silent_from, silent_to) > 21600000000
