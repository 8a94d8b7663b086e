SELECT file_path, line_no, transaction_id, merchant, card_number, card_type, status_code, country,
       transaction_date, amount, CASE WHEN NOT decodable THEN line END AS corrupt_line
FROM archive_rows
