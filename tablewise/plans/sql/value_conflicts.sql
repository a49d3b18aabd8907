WITH s1 AS (SELECT coalesce(a.sk_id_curr, b.sk_id_curr) AS sk_id_curr, a.* EXCLUDE (sk_id_curr), b.* EXCLUDE (sk_id_curr) RENAME (name_contract_type AS name_contract_type_source_1, amt_annuity AS amt_annuity_source_1, amt_credit AS amt_credit_source_1, amt_goods_price AS amt_goods_price_source_1) FROM loan_applications a FULL OUTER JOIN prior_applications b ON a.sk_id_curr = b.sk_id_curr)
SELECT step::INTEGER AS step, column_name, conflicts FROM (
SELECT 1 AS step, 'name_contract_type' AS column_name, count(*) FILTER (WHERE name_contract_type IS NOT NULL AND name_contract_type_source_1 IS NOT NULL AND name_contract_type <> name_contract_type_source_1) AS conflicts FROM s1
UNION ALL SELECT 1 AS step, 'amt_annuity' AS column_name, count(*) FILTER (WHERE amt_annuity IS NOT NULL AND amt_annuity_source_1 IS NOT NULL AND amt_annuity <> amt_annuity_source_1) AS conflicts FROM s1
UNION ALL SELECT 1 AS step, 'amt_credit' AS column_name, count(*) FILTER (WHERE amt_credit IS NOT NULL AND amt_credit_source_1 IS NOT NULL AND amt_credit <> amt_credit_source_1) AS conflicts FROM s1
UNION ALL SELECT 1 AS step, 'amt_goods_price' AS column_name, count(*) FILTER (WHERE amt_goods_price IS NOT NULL AND amt_goods_price_source_1 IS NOT NULL AND amt_goods_price <> amt_goods_price_source_1) AS conflicts FROM s1)
