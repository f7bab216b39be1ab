-- uses: leg_reports
SELECT flight_status AS from_status, to_status, count(*) AS transitions,
       count(DISTINCT (flight_iata, dep_scheduled)) AS legs,
       count(*) / sum(count(*)) OVER (PARTITION BY flight_status) AS share,
       avg(date_diff('microsecond', data_retrieved_at, next_at) / 6e7) AS avg_minutes
FROM (
    SELECT *, lead(flight_status) OVER leg AS to_status, lead(data_retrieved_at) OVER leg AS next_at
    FROM leg_reports
    WHERE flight_status IS NOT NULL
    WINDOW leg AS (PARTITION BY flight_iata, dep_scheduled ORDER BY nth)
)
WHERE to_status IS NOT NULL
GROUP BY flight_status, to_status
