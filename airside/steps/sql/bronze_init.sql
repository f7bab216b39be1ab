SELECT *, NULL::BIGINT AS batch_id, NULL::BIGINT AS record_seq FROM bronze_flights
