SELECT file_path, line_no, line FROM tx_archive_lines
WHERE split_part(file_path, '/', 1) = 'card-auth'
  AND split_part(file_path, '/', 2) BETWEEN '26-03-09' AND '26-03-15'
  AND length(split_part(file_path, '/', 2)) = 8
  AND NOT suffix(file_path, '.tmp')
