WITH RECURSIVE links AS (
    SELECT DISTINCT upper(trim(flight_iata, ' ')) AS a, upper(trim(codeshare_flight_iata, ' ')) AS b
    FROM flight_reports WHERE a <> '' AND b <> '' AND a <> b
), edges AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reach(root, code) AS (
    SELECT a, a FROM edges
    UNION
    SELECT root, b FROM reach JOIN edges ON a = code AND b > root
)
SELECT code AS flight_code, min(root) AS family_id,
       count(*) OVER (PARTITION BY min(root)) AS family_size,
       code IN (SELECT a FROM links) AS is_reseller
FROM reach
GROUP BY code
