-- uses: dim_airlines, dim_airports
SELECT *
FROM (VALUES
    ('stg_flights', 'staging', 'view', (SELECT count(*) FROM current_rows), 42),
    ('fct_flights', 'marts', 'table', (SELECT count(*) FROM current_rows), 37),
    ('dim_airlines', 'marts', 'table', (SELECT count(*) FROM dim_airlines), 5),
    ('dim_airports', 'marts', 'table', (SELECT count(*) FROM dim_airports), 5)
) AS models(model, layer, materialized, row_count, column_count)
