SELECT * EXCLUDE (ext_source_1) FROM loan_applications
