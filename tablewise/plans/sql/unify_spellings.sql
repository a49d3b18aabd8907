WITH cells AS (
  SELECT 'loan_applications' AS table_name, column_name, spelling FROM (UNPIVOT loan_applications
    ON name_contract_type, code_gender, flag_own_car, flag_own_realty, name_income_type, organization_type, occupation_type
    INTO NAME column_name VALUE spelling)
  UNION ALL SELECT 'prior_applications', column_name, spelling FROM (UNPIVOT prior_applications
    ON name_contract_type, name_contract_status, product_combination, decision_note INTO NAME column_name VALUE spelling)
  UNION ALL SELECT 'bureau_records', column_name, spelling FROM (UNPIVOT bureau_records
    ON credit_active, credit_currency, credit_type INTO NAME column_name VALUE spelling)
  UNION ALL SELECT 'installment_payments', 'payment_channel', payment_channel FROM installment_payments
  UNION ALL SELECT 'card_balances', 'name_contract_status', name_contract_status FROM card_balances
), counts AS (
  SELECT table_name, column_name, spelling, count(*) AS row_count,
         lower(trim(regexp_replace(spelling, '[\s\x0B\x{85}\p{Z}]+', ' ', 'g'), ' ')) AS folded
  FROM cells WHERE spelling IS NOT NULL GROUP BY ALL
), standards AS (
  SELECT *, first_value(spelling) OVER (PARTITION BY table_name, column_name, folded
                                        ORDER BY row_count DESC, spelling) AS standard FROM counts
)
SELECT table_name, column_name, spelling, standard, row_count FROM standards WHERE spelling <> standard
