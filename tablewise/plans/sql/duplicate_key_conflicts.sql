WITH s1 AS (SELECT coalesce(a.sk_id_curr, b.sk_id_curr) AS sk_id_curr, a.* EXCLUDE (sk_id_curr), b.* EXCLUDE (sk_id_curr) RENAME (name_contract_type AS name_contract_type_source_1, amt_annuity AS amt_annuity_source_1, amt_credit AS amt_credit_source_1, amt_goods_price AS amt_goods_price_source_1) FROM loan_applications a FULL OUTER JOIN prior_applications b ON a.sk_id_curr = b.sk_id_curr),
s2 AS (SELECT coalesce(s1.sk_id_curr, c.sk_id_curr) AS sk_id_curr, s1.* EXCLUDE (sk_id_curr), c.* EXCLUDE (sk_id_curr) FROM s1 FULL OUTER JOIN bureau_records c ON s1.sk_id_curr = c.sk_id_curr),
st AS (
  SELECT 1 AS step, (SELECT count(*) FROM s1) AS rows_after, (SELECT count(*) FROM loan_applications) AS rows_before,
         (SELECT count(DISTINCT sk_id_curr) + max(CASE WHEN sk_id_curr IS NULL THEN 1 ELSE 0 END) FROM s1) AS keys
  UNION ALL
  SELECT 2, (SELECT count(*) FROM s2), (SELECT count(*) FROM s1),
         (SELECT count(DISTINCT sk_id_curr) + max(CASE WHEN sk_id_curr IS NULL THEN 1 ELSE 0 END) FROM s2))
SELECT step::INTEGER AS step, rows_after, rows_after - rows_before AS row_growth, rows_after - keys AS duplicate_key_conflicts
FROM st
