WITH pol AS (SELECT * FROM quality_policies WHERE policy_id = 1),
pos AS (SELECT column_name, ordinal_position::INTEGER AS position, data_type FROM information_schema.columns WHERE table_name = 'installment_payments'),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM installment_payments) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
colstats AS (
  SELECT c.column_name, p.position, p.data_type, count(*) FILTER (WHERE c.v IS NULL) AS missing,
         count(DISTINCT c.v) AS u, count(*) AS n
  FROM cells c JOIN pos p USING (column_name) GROUP BY c.column_name, p.position, p.data_type),
num AS (UNPIVOT (SELECT sk_id_prev::DOUBLE AS sk_id_prev, sk_id_curr::DOUBLE AS sk_id_curr, num_instalment_version::DOUBLE AS num_instalment_version, num_instalment_number::DOUBLE AS num_instalment_number, days_instalment::DOUBLE AS days_instalment, days_entry_payment::DOUBLE AS days_entry_payment, amt_instalment::DOUBLE AS amt_instalment, amt_payment::DOUBLE AS amt_payment FROM installment_payments) ON COLUMNS(*) INTO NAME column_name VALUE x),
numstats AS (
  SELECT column_name, count(x) AS cnt, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
  FROM num GROUP BY column_name),
outl AS (
  SELECT column_name,
         count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS iqr_out,
         count(*) FILTER (WHERE std > 0 AND abs(x - mean) / std > 3) AS z_out
  FROM num JOIN numstats USING (column_name) GROUP BY column_name),
d AS (SELECT (SELECT count(*) FROM installment_payments) AS n, (SELECT count(*) FROM (SELECT DISTINCT * FROM installment_payments)) AS u),
parts AS (
  SELECT pol.policy_id, pol.policy_name,
    least(pol.duplicate_scale * 100.0 * (d.n - d.u) / d.n, pol.duplicate_cap) AS duplicate_penalty,
    least(pol.constant_per_column * (SELECT count(*) FROM colstats WHERE u <= 1), pol.constant_cap) AS constant_penalty,
    least(coalesce((SELECT sum(least(pol.missing_scale * 100.0 * missing / n, pol.missing_cap)) FROM colstats WHERE missing > 0), 0),
          pol.missing_cap) AS missing_penalty,
    least(coalesce((SELECT sum(least(pol.outlier_scale * 100.0 * o.iqr_out / d.n, pol.outlier_cap))
                    FROM numstats s JOIN outl o USING (column_name) WHERE s.q3 - s.q1 > 0), 0), pol.outlier_cap) AS outlier_penalty,
    (0)
    + coalesce((SELECT sum(CASE WHEN lower(column_name) = 'target' AND u > 2 THEN coalesce(pol.target_nonbinary_penalty, 0)
                               WHEN lower(column_name) LIKE 'flag\_%' ESCAPE '\' AND u > 2 THEN coalesce(pol.flag_nonbinary_penalty, 0)
                               ELSE 0 END) FROM colstats), 0) AS context_penalty,
    pol.grade_a, pol.grade_b, pol.grade_c, pol.grade_d
  FROM pol, d),
scored AS (
  SELECT *, duplicate_penalty + constant_penalty + missing_penalty + outlier_penalty + context_penalty AS total_penalty,
         greatest(0.0, least(100.0, 100.0 - (duplicate_penalty + constant_penalty + missing_penalty + outlier_penalty + context_penalty))) AS raw
  FROM parts),
dups AS (SELECT (SELECT count(*) FROM installment_payments) - (SELECT count(*) FROM (SELECT DISTINCT * FROM installment_payments)) AS dr)
SELECT round_even(raw, 1) AS quality_score, CASE WHEN raw >= grade_a THEN 'A' WHEN raw >= grade_b THEN 'B' WHEN raw >= grade_c THEN 'C' WHEN raw >= grade_d THEN 'D' ELSE 'F' END AS grade, (SELECT count(*) FROM installment_payments) AS row_count,
       (SELECT count(*) FROM pos)::INTEGER AS column_count,
       (SELECT count(*) FROM pos WHERE (data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%'))::INTEGER AS numeric_columns,
       (SELECT count(*) FROM pos WHERE data_type = 'VARCHAR')::INTEGER AS categorical_columns,
       (SELECT count(*) FROM pos WHERE data_type IN ('DATE', 'TIMESTAMP'))::INTEGER AS datetime_columns,
       (SELECT sum(missing) FROM colstats)::BIGINT AS missing_cells,
       100.0 * (SELECT sum(missing) FROM colstats) / (SELECT sum(n) FROM colstats) AS missing_pct,
       (SELECT dr FROM dups) AS duplicate_rows, (SELECT sum(iqr_out) FROM outl)::BIGINT AS anomalies
FROM scored
