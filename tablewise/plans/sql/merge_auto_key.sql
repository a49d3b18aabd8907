WITH c AS (
  SELECT column_name FROM information_schema.columns WHERE table_name = 'loan_applications'
  INTERSECT SELECT column_name FROM information_schema.columns WHERE table_name = 'prior_applications'
  INTERSECT SELECT column_name FROM information_schema.columns WHERE table_name = 'bureau_records')
SELECT column_name AS key_column,
       ((CASE WHEN upper(column_name) LIKE '%ID%' OR upper(column_name) LIKE '%KEY%' THEN 10 ELSE 0 END)
        + 6 + greatest(0, 10 - length(column_name)))::INTEGER AS score
FROM c ORDER BY score DESC, column_name LIMIT 1
