WITH flagged AS (
    SELECT *, (data_retrieved_at <= INTERVAL 6 HOUR + lag(data_retrieved_at) OVER (
                   PARTITION BY aircraft_registration ORDER BY data_retrieved_at)) IS NOT TRUE
              AS opens
    FROM (SELECT DISTINCT * FROM flight_reports)
    WHERE aircraft_registration IS NOT NULL
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY aircraft_registration ORDER BY data_retrieved_at)
              AS spell
    FROM flagged
)
SELECT aircraft_registration, min(data_retrieved_at) AS session_start,
       max(data_retrieved_at) AS session_end, count(*) AS reports,
       count(*) FILTER (flight_status = 'active') AS active_reports
FROM numbered
GROUP BY aircraft_registration, spell
