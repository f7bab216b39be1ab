-- uses: drop_unkeyed
SELECT batch_id, record_seq FROM drop_unkeyed
