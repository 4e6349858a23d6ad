SELECT dense_rank() OVER (ORDER BY store_id) AS id_rank, * FROM store_list
