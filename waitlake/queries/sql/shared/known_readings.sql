SELECT * FROM dated_readings JOIN known_stores USING (store_id)
