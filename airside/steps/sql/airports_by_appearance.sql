-- uses: airport_appearance_count
SELECT * FROM airport_appearance_count ORDER BY appearance_count DESC, airport_iata, airport_name
