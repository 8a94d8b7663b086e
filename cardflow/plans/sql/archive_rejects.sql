SELECT file_path, line_no, line,
       CASE WHEN json_valid(line) THEN 'not_object' ELSE 'malformed' END AS reason
FROM archive_rows
WHERE NOT decodable AND NOT suffix(file_path, '.tmp')
