-- uses: airport_mentions
SELECT airport_iata, airport_name,
       array_to_string(list_sort(list(DISTINCT airport_role)), ', ') AS airport_roles,
       count(DISTINCT airport_role) AS appearance_count
FROM airport_mentions
GROUP BY ALL
