-- uses: regional_legs
WITH cells AS (
    SELECT region_name, report_id,
           unnest(['arrival_delay', 'departure_delay', 'departure_hour', 'scheduled_hours'])
               AS name,
           unnest([arrival_delay, departure_delay, hour(dep_scheduled), scheduled_hours]) AS x
    FROM regional_legs
)
SELECT region_name, a.name AS variable_a, b.name AS variable_b, count(a.x + b.x) AS legs,
       CASE WHEN count(DISTINCT a.x) FILTER (b.x IS NOT NULL) > 1
             AND count(DISTINCT b.x) FILTER (a.x IS NOT NULL) > 1
            THEN corr(a.x, b.x) END AS correlation
FROM cells a
JOIN cells b USING (region_name, report_id)
WHERE a.name < b.name
GROUP BY ALL
