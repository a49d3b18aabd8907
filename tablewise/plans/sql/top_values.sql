WITH pos AS (SELECT column_name, ordinal_position::INTEGER AS position, data_type FROM information_schema.columns WHERE table_name = 'loan_applications'),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_applications) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
colstats AS (
  SELECT c.column_name, p.position, p.data_type, count(*) FILTER (WHERE c.v IS NULL) AS missing,
         count(DISTINCT c.v) AS u, count(*) AS n
  FROM cells c JOIN pos p USING (column_name) GROUP BY c.column_name, p.position, p.data_type),
eligible AS (SELECT column_name, n - missing AS nn FROM colstats
             WHERE (data_type = 'VARCHAR' OR ((data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%') AND u < 50 AND u::DOUBLE / n < 0.05)) AND NOT (u::DOUBLE / n > 0.95)),
counts AS (SELECT column_name, v AS value, count(*) AS count FROM cells WHERE v IS NOT NULL
           AND column_name IN (SELECT column_name FROM eligible) GROUP BY column_name, v)
SELECT c.column_name, (row_number() OVER (PARTITION BY c.column_name ORDER BY c.count DESC, c.value))::INTEGER AS rank,
       c.value, c.count, 100.0 * c.count / e.nn AS pct
FROM counts c JOIN eligible e USING (column_name)
QUALIFY rank <= 10
