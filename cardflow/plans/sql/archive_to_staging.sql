SELECT file_path, line_no, topic, archive_day, transaction_id, transaction_date, event_time, merchant,
       card_number, card_type, country, status_code, amount, year, month, day, hour, minute FROM staged
