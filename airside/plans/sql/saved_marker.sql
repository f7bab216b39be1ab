-- The greatest marker that is a complete date-time.
SELECT max(make_timestamp(epoch_us(
    try_cast(regexp_replace(marker, '^(.{19}[.\d]*)$', '\1Z') AS TIMESTAMPTZ)))) AS old_marker
FROM (SELECT trim(last_timestamp, E' \t\r\n') AS marker FROM run_markers)
WHERE regexp_full_match(marker, '\d{4}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
