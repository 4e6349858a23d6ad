-- The fields of the data lines under their column's name, which is null for a surplus field.
SELECT cell.file_path, cell.line_no, header.field AS column_name, cell.field
FROM legacy_cells cell
LEFT JOIN legacy_cells header
    ON header.file_path = cell.file_path AND header.field_no = cell.field_no AND header.line_no = 0
WHERE cell.line_no > 0
