-- uses: poll_records
SELECT poll_id, count(*) AS records FROM poll_records WHERE position < 100 GROUP BY poll_id
