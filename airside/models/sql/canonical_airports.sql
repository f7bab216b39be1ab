-- uses: reported_airports
WITH names AS (
    SELECT iata, name, count(*) AS votes FROM reported_airports WHERE name IS NOT NULL
    GROUP BY iata, name
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY count(*) DESC, name) = 1
), zones AS (
    SELECT iata, zone FROM reported_airports WHERE zone IS NOT NULL
    GROUP BY iata, zone
    QUALIFY row_number() OVER (PARTITION BY iata ORDER BY count(*) DESC, zone) = 1
)
SELECT iata AS airport_iata, names.name AS airport_name, zones.zone AS airport_timezone,
       count(*) AS mentions, coalesce(votes, 0) AS name_mentions,
       count(DISTINCT a.name) AS spellings
FROM reported_airports a
LEFT JOIN names USING (iata)
LEFT JOIN zones USING (iata)
WHERE iata IS NOT NULL
GROUP BY ALL
