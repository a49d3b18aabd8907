SELECT DISTINCT * FROM loan_applications
