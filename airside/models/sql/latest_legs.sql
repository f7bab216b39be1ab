-- Each leg's last report, with its delays in minutes.
-- uses: leg_reports
SELECT *, date_diff('microsecond', dep_scheduled, dep_actual) / 6e7 AS departure_delay,
       date_diff('microsecond', arr_scheduled, arr_actual) / 6e7 AS arrival_delay,
       date_diff('microsecond', dep_scheduled, arr_scheduled) / 3.6e9 AS scheduled_hours
FROM leg_reports
QUALIFY nth = max(nth) OVER (PARTITION BY flight_iata, dep_scheduled)
