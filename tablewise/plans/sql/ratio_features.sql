SELECT *, amt_income_total / nullif(amt_credit, 0) AS income_credit_perc,
       amt_income_total / nullif(cnt_fam_members, 0) AS income_per_person,
       amt_annuity / nullif(amt_income_total, 0) AS annuity_income_perc,
       amt_annuity / nullif(amt_credit, 0) AS payment_rate,
       days_employed::DOUBLE / nullif(days_birth, 0) AS days_employed_perc
FROM loan_applications
