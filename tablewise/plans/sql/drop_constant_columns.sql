SELECT * EXCLUDE (flag_mobil) FROM loan_applications
