-- Both ends of every distinct report.
SELECT unnest([dep_iata, arr_iata]) AS iata, unnest([dep_icao, arr_icao]) AS icao,
       unnest([dep_airport, arr_airport]) AS name, unnest([dep_timezone, arr_timezone]) AS zone
FROM (SELECT DISTINCT * FROM flight_reports)
