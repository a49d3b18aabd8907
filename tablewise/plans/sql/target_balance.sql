SELECT 'target' AS column_name, target::VARCHAR AS class, count(*) AS count,
       100.0 * count(*) / sum(count(*)) OVER () AS pct
FROM loan_applications WHERE target IS NOT NULL GROUP BY target
