WITH applicants AS (SELECT DISTINCT sk_id_curr FROM loan_applications WHERE sk_id_curr IS NOT NULL),
loans AS (SELECT DISTINCT sk_id_prev FROM prior_applications WHERE sk_id_prev IS NOT NULL),
linked AS (
  SELECT 'prior_applications' AS table_name, sk_id_curr, sk_id_prev AS record_id, NULL::BIGINT AS loan FROM prior_applications
  UNION ALL SELECT 'bureau_records', sk_id_curr, sk_id_bureau, NULL FROM bureau_records
  UNION ALL SELECT 'installment_payments', sk_id_curr, sk_id_prev, sk_id_prev FROM installment_payments
  UNION ALL SELECT 'card_balances', sk_id_curr, sk_id_prev, sk_id_prev FROM card_balances
), checked AS (
  SELECT 'loan_applications' AS table_name, sk_id_curr, NULL::BIGINT AS record_id,
         CASE WHEN days_birth < -43800 THEN ['age_over_120'] ELSE [] END
         || CASE WHEN days_birth > 0 THEN ['birth_positive'] ELSE [] END
         || CASE WHEN days_employed > 0 AND days_employed <> 365243 THEN ['employed_positive'] ELSE [] END
         || CASE WHEN amt_income_total > 100000000 THEN ['income_excessive'] ELSE [] END AS failed_rules
  FROM loan_applications
  UNION ALL
  SELECT table_name, l.sk_id_curr, record_id,
         CASE WHEN l.sk_id_curr IS NOT NULL AND a.sk_id_curr IS NULL THEN ['unknown_applicant'] ELSE [] END
         || CASE WHEN loan IS NOT NULL AND p.sk_id_prev IS NULL THEN ['unknown_loan'] ELSE [] END
  FROM linked l LEFT JOIN applicants a ON a.sk_id_curr = l.sk_id_curr LEFT JOIN loans p ON p.sk_id_prev = l.loan
)
SELECT * FROM checked WHERE len(failed_rules) > 0
