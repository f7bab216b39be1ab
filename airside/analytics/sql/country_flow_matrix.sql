-- uses: latest_legs
SELECT from_country, to_country, count(*) AS legs, count(DISTINCT airline_iata) AS airlines,
       count(*) / sum(count(*)) OVER (PARTITION BY from_country) AS origin_share
FROM (
    SELECT airline_iata,
           (SELECT min(country_name) FROM region_airports WHERE airport_iata = dep_iata)
               AS from_country,
           (SELECT min(country_name) FROM region_airports WHERE airport_iata = arr_iata)
               AS to_country
    FROM latest_legs
)
GROUP BY from_country, to_country
