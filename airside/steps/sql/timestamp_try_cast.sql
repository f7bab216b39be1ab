-- uses: record_text AS incoming_text, typed_records
SELECT *
FROM (SELECT record_seq, COLUMNS('_(scheduled|estimated|actual|updated)$') FROM incoming_text)
JOIN (
    SELECT record_seq, COLUMNS('.*_(scheduled|estimated|actual|updated)$') AS "typed_\0"
    FROM typed_records
) USING (record_seq)
