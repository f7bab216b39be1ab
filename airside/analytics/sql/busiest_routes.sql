-- uses: latest_legs
SELECT week_start,
       row_number() OVER (PARTITION BY week_start ORDER BY legs DESC, dep_iata, arr_iata)::INT
           AS route_rank,
       dep_iata, arr_iata, legs, airlines
FROM (
    SELECT date_trunc('week', dep_scheduled)::DATE AS week_start, dep_iata, arr_iata,
           count(*) AS legs, count(DISTINCT airline_iata) AS airlines
    FROM latest_legs
    WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL
    GROUP BY ALL
)
QUALIFY route_rank <= 10
