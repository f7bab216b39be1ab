-- uses: leg_reports
SELECT flight_iata, dep_scheduled, alert_kind, report_id, data_retrieved_at AS raised_at, dep_iata,
       dep_delay, max(data_retrieved_at) OVER alert AS last_seen_at
FROM (
    SELECT *, flight_status AS alert_kind FROM leg_reports
    WHERE flight_status IN ('cancelled', 'diverted')
    UNION ALL
    SELECT *, 'delayed' FROM leg_reports WHERE dep_delay >= 60
)
WINDOW alert AS (PARTITION BY flight_iata, dep_scheduled, alert_kind)
QUALIFY nth = min(nth) OVER alert
