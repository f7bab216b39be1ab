SELECT gap_start, gap_end, date_diff('hour', gap_start, gap_end) AS missed_hours,
       (SELECT count(DISTINCT poll_id) FROM api_responses
        WHERE retrieved_at >= gap_start AND retrieved_at < gap_end) AS failed_polls
FROM (
    SELECT covered + INTERVAL 1 HOUR AS gap_start, lead(covered) OVER (ORDER BY covered) AS gap_end
    FROM (
        SELECT DISTINCT date_trunc('hour', retrieved_at) AS covered
        FROM api_responses WHERE http_status = 200
    )
)
WHERE gap_end > gap_start
