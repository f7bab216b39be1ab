-- uses: pending_polls
SELECT * FROM pending_polls
