SELECT dep_iata, arr_iata, count(*) AS estimated_reports,
       (sum(count(*)) OVER ())::BIGINT AS total_reports
FROM flight_reports
WHERE dep_iata IS NOT NULL AND arr_iata IS NOT NULL
GROUP BY dep_iata, arr_iata
QUALIFY estimated_reports >= 0.0015 * total_reports
