SELECT path, line_no, file_id, line
FROM file_lines
WHERE file_id IN (
    SELECT file_id FROM text_files WHERE content IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY uploaded_at DESC, file_id DESC) = 1
)
