-- uses: regional_legs
WITH daily AS (
    SELECT region_name, dep_scheduled::DATE AS flight_date, count(*) AS departures
    FROM regional_legs GROUP BY ALL
)
SELECT d.*, sum(b.departures) FILTER (d.flight_date - b.flight_date < 7) / 7 AS avg_7d,
       d.departures / sum(b.departures) FILTER (d.flight_date - b.flight_date = 7) - 1
           AS week_change
FROM daily d
JOIN daily b ON b.region_name = d.region_name AND d.flight_date - b.flight_date BETWEEN 0 AND 7
GROUP BY d.region_name, d.flight_date, d.departures
