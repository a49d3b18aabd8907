WITH r AS (
SELECT 'cnt_fam_members' AS column_name, coalesce(max(abs(cnt_fam_members - cnt_fam_members::FLOAT::DOUBLE)), 0.0) AS e FROM loan_applications
UNION ALL SELECT 'amt_income_total' AS column_name, coalesce(max(abs(amt_income_total - amt_income_total::FLOAT::DOUBLE)), 0.0) AS e FROM loan_applications
UNION ALL SELECT 'amt_credit' AS column_name, coalesce(max(abs(amt_credit - amt_credit::FLOAT::DOUBLE)), 0.0) AS e FROM loan_applications
UNION ALL SELECT 'amt_annuity' AS column_name, coalesce(max(abs(amt_annuity - amt_annuity::FLOAT::DOUBLE)), 0.0) AS e FROM loan_applications
UNION ALL SELECT 'amt_goods_price' AS column_name, coalesce(max(abs(amt_goods_price - amt_goods_price::FLOAT::DOUBLE)), 0.0) AS e FROM loan_applications
UNION ALL SELECT 'ext_source_1' AS column_name, coalesce(max(abs(ext_source_1 - ext_source_1::FLOAT::DOUBLE)), 0.0) AS e FROM loan_applications)
SELECT column_name, e AS max_abs_error, e <= 0.0005 AS narrowed FROM r
