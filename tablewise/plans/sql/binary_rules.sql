WITH pos AS (SELECT column_name, ordinal_position::INTEGER AS position, data_type FROM information_schema.columns WHERE table_name = 'loan_applications'),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_applications) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
colstats AS (
  SELECT c.column_name, p.position, p.data_type, count(*) FILTER (WHERE c.v IS NULL) AS missing,
         count(DISTINCT c.v) AS u, count(*) AS n
  FROM cells c JOIN pos p USING (column_name) GROUP BY c.column_name, p.position, p.data_type)
SELECT column_name, u AS distinct_count,
       CASE WHEN u > 2 THEN (CASE WHEN lower(column_name) = 'target' THEN 2.0 ELSE 1.0 END) ELSE 0.0 END AS penalty
FROM colstats WHERE lower(column_name) = 'target' OR lower(column_name) LIKE 'flag\_%' ESCAPE '\'
