SELECT regexp_extract(file_path, '^(.*)/[^/]*$', 1) AS folder, line, count(*) AS copies,
       count(DISTINCT file_path) AS files
FROM tx_archive_lines
WHERE NOT suffix(file_path, '.tmp') AND NOT regexp_full_match(line, '\s*')
GROUP BY 1, 2 HAVING count(*) >= 2
