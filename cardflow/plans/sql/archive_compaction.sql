SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, line FROM tx_archive_lines
WHERE NOT suffix(file_path, '.tmp')
