SELECT * EXCLUDE (manner) FROM chunk_walks WHERE manner = 'cautious'
