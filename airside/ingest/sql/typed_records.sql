-- The rows of incoming_text converted, with the number of values that would not convert.
WITH well_formed AS (
    SELECT COLUMNS(lambda c: c !~ 'airline_id|.*_(delay|scheduled|estimated|actual|updated)'),
           COLUMNS('^airline_id$|_delay$')
               .regexp_extract('^ *([+-]?(\d+\.?\d*|\.\d+)) *$', 1),
           COLUMNS('_(scheduled|estimated|actual|updated)$')
               .regexp_extract('^ *(\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
                               || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?) *$', 1)
               .regexp_replace('^(.{10})$', '\1 00:00')
               .regexp_replace('^(.{16})($|[Z+-])', '\1:00\2')
               .regexp_replace('^(.{19}[.\d]*)$', '\1Z'),
           list_count([*COLUMNS('^airline_id$|_(delay|scheduled|estimated|actual|updated)$')])
               AS given
    FROM incoming_text
), typed AS (
    SELECT COLUMNS(lambda c: c !~ 'airline_id|.*_(delay|scheduled|estimated|actual|updated)'),
           try_cast(round(try_cast(COLUMNS('^airline_id$|_delay$') AS DECIMAL(38, 20))) AS INT),
           make_timestamp(epoch_us(
               try_cast(COLUMNS('_(scheduled|estimated|actual|updated)$') AS TIMESTAMPTZ)))
    FROM well_formed
)
SELECT * EXCLUDE (given, integers, times), (given - integers - times)::INT AS unconvertible
FROM (
    SELECT *, list_count([*COLUMNS('^airline_id$|_delay$')]) AS integers,
           list_count([*COLUMNS('_(scheduled|estimated|actual|updated)$')]) AS times
    FROM typed
)
