SELECT data_retrieved_at::DATE AS retrieved_on, count(*) AS exported_rows
FROM bronze_flights
GROUP BY ALL
