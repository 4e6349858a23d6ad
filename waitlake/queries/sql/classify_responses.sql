SELECT arrival, store_id, state, n_times FROM responses
