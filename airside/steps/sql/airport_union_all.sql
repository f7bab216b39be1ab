-- uses: airport_mentions
SELECT DISTINCT * EXCLUDE (flight_id) FROM airport_mentions
