SELECT CAST(payment_type_id AS INTEGER) AS payment_type_id, payment_type_name FROM payment_types
