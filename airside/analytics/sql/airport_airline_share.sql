-- uses: latest_legs
SELECT dep_iata, sum(legs)::BIGINT AS departures, count(*) AS airlines,
       first(airline_iata ORDER BY legs DESC, airline_iata) AS top_airline,
       max(share) AS top_share, sum(share * share) AS concentration
FROM (
    SELECT dep_iata, airline_iata, count(*) AS legs,
           count(*) / sum(count(*)) OVER (PARTITION BY dep_iata) AS share
    FROM latest_legs
    WHERE codeshare_flight_iata IS NULL AND dep_iata IS NOT NULL AND airline_iata IS NOT NULL
    GROUP BY dep_iata, airline_iata
)
GROUP BY dep_iata
