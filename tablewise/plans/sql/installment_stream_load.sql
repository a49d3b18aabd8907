SELECT DISTINCT * FROM installment_payments
