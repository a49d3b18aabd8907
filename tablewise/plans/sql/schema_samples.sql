WITH s AS (
SELECT 'sk_id_prev' AS column_name, 1 AS position, (list(sk_id_prev::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE sk_id_prev IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'sk_id_curr' AS column_name, 2 AS position, (list(sk_id_curr::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE sk_id_curr IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'name_contract_type' AS column_name, 3 AS position, (list(name_contract_type::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE name_contract_type IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'amt_annuity' AS column_name, 4 AS position, (list(amt_annuity::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE amt_annuity IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'amt_application' AS column_name, 5 AS position, (list(amt_application::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE amt_application IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'amt_credit' AS column_name, 6 AS position, (list(amt_credit::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE amt_credit IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'amt_goods_price' AS column_name, 7 AS position, (list(amt_goods_price::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE amt_goods_price IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'name_contract_status' AS column_name, 8 AS position, (list(name_contract_status::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE name_contract_status IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'days_decision' AS column_name, 9 AS position, (list(days_decision::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE days_decision IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'cnt_payment' AS column_name, 10 AS position, (list(cnt_payment::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE cnt_payment IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'days_first_drawing' AS column_name, 11 AS position, (list(days_first_drawing::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE days_first_drawing IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'days_first_due' AS column_name, 12 AS position, (list(days_first_due::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE days_first_due IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'days_last_due_1st_version' AS column_name, 13 AS position, (list(days_last_due_1st_version::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE days_last_due_1st_version IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'days_last_due' AS column_name, 14 AS position, (list(days_last_due::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE days_last_due IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'days_termination' AS column_name, 15 AS position, (list(days_termination::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE days_termination IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'product_combination' AS column_name, 16 AS position, (list(product_combination::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE product_combination IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'decision_note' AS column_name, 17 AS position, (list(decision_note::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE decision_note IS NOT NULL))[1:3] AS samples FROM prior_applications
UNION ALL SELECT 'decided_at' AS column_name, 18 AS position, (list(decided_at::VARCHAR ORDER BY sk_id_prev) FILTER (WHERE decided_at IS NOT NULL))[1:3] AS samples FROM prior_applications)
SELECT s.column_name, s.position::INTEGER AS position,
       CASE p.data_type WHEN 'VARCHAR' THEN 'STRING' WHEN 'TIMESTAMP' THEN 'TIMESTAMP_NTZ' ELSE p.data_type END AS data_type,
       coalesce(s.samples, []::VARCHAR[]) AS samples
FROM s JOIN information_schema.columns p ON p.table_name = 'prior_applications' AND p.column_name = s.column_name
