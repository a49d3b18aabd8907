WITH num AS (UNPIVOT (SELECT sk_id_bureau::DOUBLE AS sk_id_bureau, sk_id_curr::DOUBLE AS sk_id_curr, days_credit::DOUBLE AS days_credit, credit_day_overdue::DOUBLE AS credit_day_overdue, days_credit_enddate::DOUBLE AS days_credit_enddate, amt_credit_max_overdue::DOUBLE AS amt_credit_max_overdue, amt_credit_sum::DOUBLE AS amt_credit_sum, amt_credit_sum_debt::DOUBLE AS amt_credit_sum_debt, amt_credit_sum_overdue::DOUBLE AS amt_credit_sum_overdue, days_credit_update::DOUBLE AS days_credit_update FROM bureau_records) ON COLUMNS(*) INTO NAME column_name VALUE x),
numstats AS (
  SELECT column_name, count(x) AS cnt, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
  FROM num GROUP BY column_name),
outl AS (
  SELECT column_name,
         count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS iqr_out,
         count(*) FILTER (WHERE std > 0 AND abs(x - mean) / std > 3) AS z_out
  FROM num JOIN numstats USING (column_name) GROUP BY column_name)
SELECT count(*) FILTER (WHERE s.q3 - s.q1 > 0)::INTEGER AS scored_columns,
       least(coalesce(sum(least(0.05 * 100.0 * o.iqr_out / (SELECT count(*) FROM bureau_records), 3.0))
                      FILTER (WHERE s.q3 - s.q1 > 0), 0.0), 3.0) AS penalty
FROM numstats s JOIN outl o USING (column_name)
