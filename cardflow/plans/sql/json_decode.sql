SELECT topic, "partition", "offset", decodable, transaction_id, merchant, card_number, card_type,
       status_code, country, transaction_date, amount
FROM decoded WHERE origin = 'message'
