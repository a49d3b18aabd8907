WITH prior_applications_sem AS (
  WITH pos AS (SELECT column_name, ordinal_position::INTEGER AS position, data_type FROM information_schema.columns WHERE table_name = 'prior_applications'), cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM prior_applications) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))), colstats AS (
  SELECT c.column_name, p.position, p.data_type, count(*) FILTER (WHERE c.v IS NULL) AS missing,
         count(DISTINCT c.v) AS u, count(*) AS n
  FROM cells c JOIN pos p USING (column_name) GROUP BY c.column_name, p.position, p.data_type)
  SELECT 'prior_applications' AS table_name, column_name, CASE WHEN data_type = 'BOOLEAN' THEN 'boolean'
       WHEN (data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%') AND u < 50 AND u::DOUBLE / n < 0.05 THEN 'categorical_candidate'
       WHEN (data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%') THEN 'numeric'
       WHEN data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'datetime'
       WHEN data_type = 'VARCHAR' THEN 'text' ELSE 'unknown' END AS semantic_type, u::DOUBLE / n AS distinct_ratio FROM colstats),
loan_applications_sem AS (
  WITH pos AS (SELECT column_name, ordinal_position::INTEGER AS position, data_type FROM information_schema.columns WHERE table_name = 'loan_applications'), cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_applications) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))), colstats AS (
  SELECT c.column_name, p.position, p.data_type, count(*) FILTER (WHERE c.v IS NULL) AS missing,
         count(DISTINCT c.v) AS u, count(*) AS n
  FROM cells c JOIN pos p USING (column_name) GROUP BY c.column_name, p.position, p.data_type)
  SELECT 'loan_applications' AS table_name, column_name, CASE WHEN data_type = 'BOOLEAN' THEN 'boolean'
       WHEN (data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%') AND u < 50 AND u::DOUBLE / n < 0.05 THEN 'categorical_candidate'
       WHEN (data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%') THEN 'numeric'
       WHEN data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'datetime'
       WHEN data_type = 'VARCHAR' THEN 'text' ELSE 'unknown' END AS semantic_type, u::DOUBLE / n AS distinct_ratio FROM colstats)
SELECT table_name, column_name, distinct_ratio FROM (
  SELECT * FROM prior_applications_sem UNION ALL SELECT * FROM loan_applications_sem)
WHERE semantic_type IN ('text', 'categorical_candidate') AND distinct_ratio > 0.95
