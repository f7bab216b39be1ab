-- uses: saved_marker
SELECT DISTINCT poll_id, retrieved_at, http_status
FROM api_responses
WHERE retrieved_at > coalesce((FROM saved_marker), '-infinity')
