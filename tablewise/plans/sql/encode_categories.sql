WITH pos AS (SELECT column_name, ordinal_position::INTEGER AS position, data_type FROM information_schema.columns WHERE table_name = 'loan_applications'),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_applications) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
colstats AS (
  SELECT c.column_name, p.position, p.data_type, count(*) FILTER (WHERE c.v IS NULL) AS missing,
         count(DISTINCT c.v) AS u, count(*) AS n
  FROM cells c JOIN pos p USING (column_name) GROUP BY c.column_name, p.position, p.data_type)
SELECT c.column_name, c.u AS distinct_count, c.u::DOUBLE / c.n < 0.5 AS categorical,
       CASE WHEN c.u::DOUBLE / c.n < 0.5 THEN (SELECT list(DISTINCT x.v ORDER BY x.v) FROM cells x
                                               WHERE x.column_name = c.column_name AND x.v IS NOT NULL) END AS dictionary
FROM colstats c WHERE c.data_type = 'VARCHAR'
