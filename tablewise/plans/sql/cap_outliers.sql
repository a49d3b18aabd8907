WITH pos AS (SELECT column_name, ordinal_position::INTEGER AS position, data_type FROM information_schema.columns WHERE table_name = 'bureau_records'),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM bureau_records) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
colstats AS (
  SELECT c.column_name, p.position, p.data_type, count(*) FILTER (WHERE c.v IS NULL) AS missing,
         count(DISTINCT c.v) AS u, count(*) AS n
  FROM cells c JOIN pos p USING (column_name) GROUP BY c.column_name, p.position, p.data_type),
num AS (UNPIVOT (SELECT sk_id_bureau::DOUBLE AS sk_id_bureau, sk_id_curr::DOUBLE AS sk_id_curr, days_credit::DOUBLE AS days_credit, credit_day_overdue::DOUBLE AS credit_day_overdue, days_credit_enddate::DOUBLE AS days_credit_enddate, amt_credit_max_overdue::DOUBLE AS amt_credit_max_overdue, amt_credit_sum::DOUBLE AS amt_credit_sum, amt_credit_sum_debt::DOUBLE AS amt_credit_sum_debt, amt_credit_sum_overdue::DOUBLE AS amt_credit_sum_overdue, days_credit_update::DOUBLE AS days_credit_update FROM bureau_records) ON COLUMNS(*) INTO NAME column_name VALUE x),
numstats AS (
  SELECT column_name, count(x) AS cnt, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
  FROM num GROUP BY column_name),
outl AS (
  SELECT column_name,
         count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS iqr_out,
         count(*) FILTER (WHERE std > 0 AND abs(x - mean) / std > 3) AS z_out
  FROM num JOIN numstats USING (column_name) GROUP BY column_name)
SELECT s.column_name, s.q1 - 1.5 * (s.q3 - s.q1) AS lower, s.q3 + 1.5 * (s.q3 - s.q1) AS upper, o.iqr_out AS changed
FROM numstats s JOIN outl o USING (column_name) JOIN colstats c USING (column_name)
WHERE o.iqr_out > 0 AND NOT (c.u < 50 AND c.u::DOUBLE / c.n < 0.05)
