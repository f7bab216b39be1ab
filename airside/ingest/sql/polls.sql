-- Each distinct poll, why it failed if it did, and the elements of its data array.
SELECT poll_id, retrieved_at, http_status, failure,
       CASE WHEN failure IS NULL AND json_type(answer, '$.data') = 'ARRAY'
            THEN json_extract(answer, '$.data[*]') END AS elements
FROM (
    SELECT *,
           CASE WHEN json_valid(body) THEN body END AS answer,
           CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                WHEN json_type(answer) IS DISTINCT FROM 'OBJECT' THEN 'bad_body' END AS failure
    FROM (SELECT DISTINCT * FROM api_responses)
)
