SELECT file_path, content, has_shape, is_valid,
    CASE WHEN is_valid THEN folder::DATE END AS obs_date,
    CASE WHEN is_valid THEN stem[1] END AS region,
    CASE WHEN is_valid THEN stem[2]::BIGINT END AS store_id,
    CASE WHEN is_valid THEN array_to_string(stem[3:], '_') END AS store_name
FROM (
    SELECT *, split_part(file_path, '/', 1) AS folder, string_split(split_part(file_path, '/', 2)[:-5], '_') AS stem,
        len(string_split(file_path, '/')) = 2 AND file_path LIKE '202%.csv' AND len(stem) >= 3 AS has_shape,
        has_shape AND regexp_full_match(folder, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND try_cast(folder AS DATE) IS NOT NULL
            AND regexp_full_match(stem[2], '[0-9]{1,18}') AS is_valid
    FROM legacy_files)
