-- uses: saved_marker
SELECT (SELECT coalesce(max(run_id), 0) + 1 FROM run_markers) AS run_id,
       greatest((FROM saved_marker), (SELECT max(retrieved_at) FROM api_responses)) AS marked_at
