-- uses: stg_flights
SELECT COLUMNS(lambda c: NOT regexp_matches(c,
           '_airport_(icao|name)$|_(serial|baggage|delay_minutes|timezone|updated_at)$|^ingested')),
       md5(flight_id || '-'
           || coalesce(departure_scheduled_time::VARCHAR, '_dbt_utils_surrogate_key_null_'))
           AS flight_key,
       date_diff('microsecond', departure_scheduled_time, arrival_scheduled_time) / 3.6e9
           AS scheduled_flight_duration_hours,
       date_diff('microsecond', departure_scheduled_time, departure_actual_time) / 6e7
           AS departure_delay_minutes_actual,
       date_diff('microsecond', arrival_scheduled_time, arrival_actual_time) / 6e7
           AS arrival_delay_minutes_actual,
       coalesce(MAP {'scheduled': 'Scheduled', 'active': 'Active (In Air)', 'landed': 'Landed',
                     'cancelled': 'Cancelled'}[flight_status], flight_status)
           AS flight_status_description,
       ingested_at AS record_ingested_at
FROM stg_flights
