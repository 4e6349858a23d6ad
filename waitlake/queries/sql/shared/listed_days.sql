SELECT try_cast(file_name[7:16] AS DATE) AS obs_date, modified_at
FROM day_files
WHERE regexp_full_match(file_name, 'queue_[0-9]{4}-[0-9]{2}-[0-9]{2}\.parquet')
    AND try_cast(file_name[7:16] AS DATE) IS NOT NULL
