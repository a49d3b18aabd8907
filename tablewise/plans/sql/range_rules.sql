SELECT rule, violations, CASE WHEN violations > 0 THEN weight ELSE 0.0 END AS penalty FROM (
  SELECT 'birth_positive' AS rule, count(*) FILTER (WHERE days_birth > 0) AS violations, 1.0 AS weight FROM loan_applications
  UNION ALL SELECT 'age_over_120', count(*) FILTER (WHERE days_birth < -43800), 1.0 FROM loan_applications
  UNION ALL SELECT 'employed_positive', count(*) FILTER (WHERE days_employed > 0), 1.0 FROM loan_applications
  UNION ALL SELECT 'income_excessive', count(*) FILTER (WHERE amt_income_total > 100000000), 2.0 FROM loan_applications)
