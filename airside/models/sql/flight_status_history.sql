-- uses: leg_reports
WITH flagged AS (
    SELECT *, nth = 1 OR flight_status IS DISTINCT FROM lag(flight_status) OVER leg
                      OR dep_estimated IS DISTINCT FROM lag(dep_estimated) OVER leg AS opens
    FROM leg_reports
    WINDOW leg AS (PARTITION BY flight_iata, dep_scheduled ORDER BY nth)
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY flight_iata, dep_scheduled ORDER BY nth) AS version
    FROM flagged
)
SELECT flight_iata, dep_scheduled, version::INT AS version, flight_status, dep_estimated,
       min(data_retrieved_at) AS valid_from,
       lead(min(data_retrieved_at)) OVER (PARTITION BY flight_iata, dep_scheduled ORDER BY version)
           AS valid_to,
       valid_to IS NULL AS is_current, count(*) AS reports
FROM numbered
GROUP BY flight_iata, dep_scheduled, version, flight_status, dep_estimated
