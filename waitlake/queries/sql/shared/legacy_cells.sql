-- One row per field of each non-empty line; line_no 0 is the header.
SELECT file_path, line_no, field_no, has_open_quote,
    nullif(CASE WHEN raw LIKE '"%' THEN replace(raw[2:-2], '""', '"') ELSE raw END, '') AS field
FROM (
    SELECT file_path, line_no, unnest(fields) AS raw, generate_subscripts(fields, 1) AS field_no,
        array_to_string(fields, ',') <> line AS has_open_quote
    FROM (
        SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1) AS fields
        FROM (
            SELECT file_path, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS line_no
            FROM (
                SELECT file_path, list_filter(
                    regexp_split_to_array(regexp_replace(content, '^\x{FEFF}', ''), '\r?\n'),
                    lambda line: line <> '') AS lines
                FROM legacy_names
                WHERE is_valid))))
