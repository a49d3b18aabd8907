WITH pos AS (SELECT column_name, ordinal_position::INTEGER AS position, data_type FROM information_schema.columns WHERE table_name = 'prior_applications'),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM prior_applications) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
colstats AS (
  SELECT c.column_name, p.position, p.data_type, count(*) FILTER (WHERE c.v IS NULL) AS missing,
         count(DISTINCT c.v) AS u, count(*) AS n
  FROM cells c JOIN pos p USING (column_name) GROUP BY c.column_name, p.position, p.data_type)
SELECT column_name, position FROM colstats WHERE u = n
