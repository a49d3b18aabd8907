SELECT *, 'loan_applications' AS _source_dataset FROM loan_applications
