-- The JSON objects of each poll with their zero-based positions.
-- uses: polls
SELECT *
FROM (
    SELECT poll_id, (generate_subscripts(elements, 1) - 1)::INT AS position, retrieved_at,
           unnest(elements) AS record_json
    FROM polls
)
WHERE json_type(record_json) = 'OBJECT'
