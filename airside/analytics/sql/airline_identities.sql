WITH RECURSIVE named AS (
    SELECT *
    FROM (
        SELECT DISTINCT report_id,
               unnest(['id:' || airline_id, 'iata:' || nullif(upper(trim(airline_iata, ' ')), ''),
                       'icao:' || nullif(upper(trim(airline_icao, ' ')), '')]) AS identifier
        FROM flight_reports
    )
    WHERE identifier IS NOT NULL
), edges AS (
    SELECT DISTINCT x.identifier AS a, y.identifier AS b FROM named x JOIN named y USING (report_id)
), reach(root, identifier) AS (
    SELECT a, a FROM edges
    UNION
    SELECT root, b FROM reach JOIN edges ON a = identifier AND b > root
), carriers AS (
    SELECT identifier, min(root) AS carrier_id FROM reach GROUP BY identifier
)
SELECT *
FROM carriers
JOIN (
    SELECT carrier_id, count(DISTINCT identifier) AS carrier_size,
           count(DISTINCT report_id) AS carrier_reports
    FROM carriers JOIN named USING (identifier) GROUP BY carrier_id
) USING (carrier_id)
