WITH k AS (
SELECT 'sk_id_curr' AS column_name,
       (100.0 * (SELECT count(*) FILTER (WHERE sk_id_curr IS NULL) FROM loan_applications) / (SELECT count(*) FROM loan_applications)
      + 100.0 * (SELECT count(*) FILTER (WHERE sk_id_curr IS NULL) FROM prior_applications) / (SELECT count(*) FROM prior_applications)) / 2
       AS mean_null_pct,
       (SELECT count(DISTINCT v) FROM (SELECT sk_id_curr AS v FROM loan_applications UNION ALL SELECT sk_id_curr FROM prior_applications)) AS distinct_count
UNION ALL SELECT 'name_contract_type' AS column_name,
       (100.0 * (SELECT count(*) FILTER (WHERE name_contract_type IS NULL) FROM loan_applications) / (SELECT count(*) FROM loan_applications)
      + 100.0 * (SELECT count(*) FILTER (WHERE name_contract_type IS NULL) FROM prior_applications) / (SELECT count(*) FROM prior_applications)) / 2
       AS mean_null_pct,
       (SELECT count(DISTINCT v) FROM (SELECT name_contract_type AS v FROM loan_applications UNION ALL SELECT name_contract_type FROM prior_applications)) AS distinct_count
UNION ALL SELECT 'amt_credit' AS column_name,
       (100.0 * (SELECT count(*) FILTER (WHERE amt_credit IS NULL) FROM loan_applications) / (SELECT count(*) FROM loan_applications)
      + 100.0 * (SELECT count(*) FILTER (WHERE amt_credit IS NULL) FROM prior_applications) / (SELECT count(*) FROM prior_applications)) / 2
       AS mean_null_pct,
       (SELECT count(DISTINCT v) FROM (SELECT amt_credit AS v FROM loan_applications UNION ALL SELECT amt_credit FROM prior_applications)) AS distinct_count
UNION ALL SELECT 'amt_annuity' AS column_name,
       (100.0 * (SELECT count(*) FILTER (WHERE amt_annuity IS NULL) FROM loan_applications) / (SELECT count(*) FROM loan_applications)
      + 100.0 * (SELECT count(*) FILTER (WHERE amt_annuity IS NULL) FROM prior_applications) / (SELECT count(*) FROM prior_applications)) / 2
       AS mean_null_pct,
       (SELECT count(DISTINCT v) FROM (SELECT amt_annuity AS v FROM loan_applications UNION ALL SELECT amt_annuity FROM prior_applications)) AS distinct_count
UNION ALL SELECT 'amt_goods_price' AS column_name,
       (100.0 * (SELECT count(*) FILTER (WHERE amt_goods_price IS NULL) FROM loan_applications) / (SELECT count(*) FROM loan_applications)
      + 100.0 * (SELECT count(*) FILTER (WHERE amt_goods_price IS NULL) FROM prior_applications) / (SELECT count(*) FROM prior_applications)) / 2
       AS mean_null_pct,
       (SELECT count(DISTINCT v) FROM (SELECT amt_goods_price AS v FROM loan_applications UNION ALL SELECT amt_goods_price FROM prior_applications)) AS distinct_count),
g AS (SELECT *, CASE WHEN mean_null_pct > 50 THEN 'poor' WHEN mean_null_pct > 20 THEN 'fair'
                     WHEN distinct_count < 1000 THEN 'good' ELSE 'excellent' END AS suitability,
             CASE WHEN mean_null_pct > 50 THEN 3 WHEN mean_null_pct > 20 THEN 2 WHEN distinct_count < 1000 THEN 1 ELSE 0 END AS grade_order,
             ((CASE WHEN upper(column_name) LIKE '%ID%' OR upper(column_name) LIKE '%KEY%' THEN 10 ELSE 0 END)
              + 4 + greatest(0, 10 - length(column_name)))::INTEGER AS score
      FROM k),
r AS (SELECT *, (row_number() OVER (ORDER BY score DESC, grade_order, column_name))::INTEGER AS rank FROM g)
SELECT column_name, distinct_count, mean_null_pct, suitability, score, rank, rank = 1 AS chosen FROM r
