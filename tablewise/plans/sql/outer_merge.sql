WITH s1 AS (SELECT coalesce(a.sk_id_curr, b.sk_id_curr) AS sk_id_curr, a.* EXCLUDE (sk_id_curr), b.* EXCLUDE (sk_id_curr) RENAME (name_contract_type AS name_contract_type_source_1, amt_annuity AS amt_annuity_source_1, amt_credit AS amt_credit_source_1, amt_goods_price AS amt_goods_price_source_1) FROM loan_applications a FULL OUTER JOIN prior_applications b ON a.sk_id_curr = b.sk_id_curr),
s2 AS (SELECT coalesce(s1.sk_id_curr, c.sk_id_curr) AS sk_id_curr, s1.* EXCLUDE (sk_id_curr), c.* EXCLUDE (sk_id_curr) FROM s1 FULL OUTER JOIN bureau_records c ON s1.sk_id_curr = c.sk_id_curr)
SELECT * FROM s2
