-- uses: dim_airlines, dim_airports
WITH tests(child_column, parent_table) AS (
    VALUES ('airline_iata', 'dim_airlines'), ('airline_id', 'dim_airlines'),
           ('departure_airport_iata', 'dim_airports'), ('arrival_airport_iata', 'dim_airports'),
           ('departure_airport_iata', 'region_airports'),
           ('arrival_airport_iata', 'region_airports')
), children AS (
    UNPIVOT (
        SELECT airline_iata, airline_id::VARCHAR AS airline_id,
               dep_iata AS departure_airport_iata, arr_iata AS arrival_airport_iata
        FROM current_rows
    ) ON COLUMNS(*) INTO NAME child_column VALUE code
), judged AS (
    SELECT *, CASE
        WHEN child_column = 'airline_iata' THEN code IN (SELECT airline_iata FROM dim_airlines)
        WHEN child_column = 'airline_id' THEN code IN (SELECT airline_id::VARCHAR FROM dim_airlines)
        WHEN parent_table = 'dim_airports' THEN code IN (SELECT airport_iata FROM dim_airports)
        ELSE code IN (SELECT airport_iata FROM region_airports) END IS NOT TRUE AS missing
    FROM tests
    LEFT JOIN children USING (child_column)
)
SELECT child_column, parent_table, count(code) AS checked_rows,
       count(code) FILTER (missing) AS failures,
       count(DISTINCT code) FILTER (missing) AS missing_values, failures = 0 AS passed
FROM judged
GROUP BY child_column, parent_table
