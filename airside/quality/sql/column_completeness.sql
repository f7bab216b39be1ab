SELECT airline AS airline_iata, column_name, count(*) AS reports,
       count(*) - count(cell) AS null_values,
       count(*) FILTER (regexp_full_match(cell, ' *')) AS blank_values,
       (reports - null_values - blank_values) / reports AS filled_rate
FROM (
    SELECT airline_iata AS airline,
           COLUMNS(* EXCLUDE (report_id, batch_id, data_retrieved_at))::VARCHAR
    FROM (SELECT DISTINCT * FROM flight_reports)
) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (airline))))
GROUP BY airline, column_name
