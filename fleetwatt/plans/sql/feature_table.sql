SELECT * EXCLUDE (reading_id, batch_id, received_at, ready) FROM ${reading_history} WHERE ready
