SELECT * FROM loan_applications ORDER BY sk_id_curr LIMIT 5
