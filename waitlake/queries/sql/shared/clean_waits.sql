SELECT * FROM clean_readings WHERE wait_data IS NOT NULL
