WITH daily AS (
    SELECT data_retrieved_at::DATE AS report_date, column_name, count(*) AS reports,
           count(*) - count(cell) AS null_values
    FROM (SELECT DISTINCT * FROM flight_reports)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (flight_iata, dep_iata, arr_iata, flight_status))
    GROUP BY ALL
)
SELECT d.*, d.null_values / d.reports AS null_rate,
       sum(b.null_values) / sum(b.reports) AS baseline_rate,
       coalesce(d.null_values * sum(b.reports) > 2 * sum(b.null_values) * d.reports, false) AS alert
FROM daily d
LEFT JOIN daily b ON b.column_name = d.column_name AND d.report_date - b.report_date BETWEEN 1 AND 7
GROUP BY d.report_date, d.column_name, d.reports, d.null_values
