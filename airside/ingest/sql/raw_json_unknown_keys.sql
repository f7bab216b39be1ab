WITH objects AS (
    SELECT record_id, data_retrieved_at, section,
           json_extract(CASE WHEN json_valid(raw_json) THEN raw_json END,
                        concat_ws('.', '$', section)) AS members
    FROM bronze_flights,
         unnest([NULL, 'flight', 'aircraft', 'airline', 'codeshare', 'departure', 'arrival'])
             AS sections(section)
), paths AS (
    SELECT record_id, data_retrieved_at, concat_ws('.', section, member.key) AS path,
           arg_max(member.type, member.id) <> 'NULL' AS is_filled
    FROM objects, json_each(members) AS member
    WHERE json_type(members) = 'OBJECT'
    GROUP BY ALL
)
SELECT path, count(*) AS records, count(*) FILTER (is_filled) AS filled,
       min(data_retrieved_at) AS first_seen, max(data_retrieved_at) AS last_seen
FROM paths
WHERE NOT regexp_full_match(path, concat_ws('|',
    'flight_status|updated',
    'flight(\.(iata|icao|number))?',
    'aircraft(\.(iata|registration|serial|type))?',
    'airline(\.(id|name|iata|icao))?',
    'codeshare(\.(airline_iata|airline_icao|flight_iata|flight_number))?',
    '(departure|arrival)(\.(airport|iata|icao|terminal|gate|delay))?',
    '(departure|arrival)\.(scheduled|estimated|actual|timezone)|arrival\.baggage'))
GROUP BY path
