WITH num AS (UNPIVOT (SELECT sk_id_prev::DOUBLE AS sk_id_prev, sk_id_curr::DOUBLE AS sk_id_curr, months_balance::DOUBLE AS months_balance, amt_balance::DOUBLE AS amt_balance, amt_credit_limit_actual::DOUBLE AS amt_credit_limit_actual, amt_drawings_current::DOUBLE AS amt_drawings_current, amt_payment_current::DOUBLE AS amt_payment_current, cnt_drawings_current::DOUBLE AS cnt_drawings_current, sk_dpd::DOUBLE AS sk_dpd FROM card_balances) ON COLUMNS(*) INTO NAME column_name VALUE x),
numstats AS (
  SELECT column_name, count(x) AS cnt, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
  FROM num GROUP BY column_name),
outl AS (
  SELECT column_name,
         count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS iqr_out,
         count(*) FILTER (WHERE std > 0 AND abs(x - mean) / std > 3) AS z_out
  FROM num JOIN numstats USING (column_name) GROUP BY column_name),
cv AS (SELECT column_name, std / mean AS cv FROM numstats WHERE cnt >= 2 AND mean <> 0 AND std IS NOT NULL)
SELECT column_name, cv, (SELECT max(cv) FROM cv) > 2 AS high_variance FROM cv WHERE isfinite(cv)
