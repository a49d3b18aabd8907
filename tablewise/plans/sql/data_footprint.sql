WITH b AS (
SELECT 'sk_id_prev' AS column_name, (count(sk_id_prev) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'sk_id_curr' AS column_name, (count(sk_id_curr) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'name_contract_type' AS column_name, (coalesce(sum(strlen(name_contract_type)), 0))::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'amt_annuity' AS column_name, (count(amt_annuity) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'amt_application' AS column_name, (count(amt_application) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'amt_credit' AS column_name, (count(amt_credit) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'amt_goods_price' AS column_name, (count(amt_goods_price) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'name_contract_status' AS column_name, (coalesce(sum(strlen(name_contract_status)), 0))::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'days_decision' AS column_name, (count(days_decision) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'cnt_payment' AS column_name, (count(cnt_payment) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'days_first_drawing' AS column_name, (count(days_first_drawing) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'days_first_due' AS column_name, (count(days_first_due) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'days_last_due_1st_version' AS column_name, (count(days_last_due_1st_version) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'days_last_due' AS column_name, (count(days_last_due) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'days_termination' AS column_name, (count(days_termination) * 8)::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'product_combination' AS column_name, (coalesce(sum(strlen(product_combination)), 0))::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'decision_note' AS column_name, (coalesce(sum(strlen(decision_note)), 0))::BIGINT AS bytes FROM prior_applications
UNION ALL SELECT 'decided_at' AS column_name, (count(decided_at) * 8)::BIGINT AS bytes FROM prior_applications
)
SELECT column_name, bytes, (sum(bytes) OVER ())::BIGINT AS total_bytes FROM b
