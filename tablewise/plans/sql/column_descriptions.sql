WITH pos AS (SELECT column_name, ordinal_position::INTEGER AS position, data_type FROM information_schema.columns WHERE table_name = 'loan_applications'),
cells AS (SELECT * FROM (SELECT COLUMNS(*)::VARCHAR FROM loan_applications) UNPIVOT INCLUDE NULLS (v FOR column_name IN (COLUMNS(*)))),
colstats AS (
  SELECT c.column_name, p.position, p.data_type, count(*) FILTER (WHERE c.v IS NULL) AS missing,
         count(DISTINCT c.v) AS u, count(*) AS n
  FROM cells c JOIN pos p USING (column_name) GROUP BY c.column_name, p.position, p.data_type),
num AS (UNPIVOT (SELECT sk_id_curr::DOUBLE AS sk_id_curr, target::DOUBLE AS target, cnt_children::DOUBLE AS cnt_children, cnt_fam_members::DOUBLE AS cnt_fam_members, amt_income_total::DOUBLE AS amt_income_total, amt_credit::DOUBLE AS amt_credit, amt_annuity::DOUBLE AS amt_annuity, amt_goods_price::DOUBLE AS amt_goods_price, days_birth::DOUBLE AS days_birth, days_employed::DOUBLE AS days_employed, flag_mobil::DOUBLE AS flag_mobil, flag_document_3::DOUBLE AS flag_document_3, region_rating_client::DOUBLE AS region_rating_client, hour_appr_process_start::DOUBLE AS hour_appr_process_start, ext_source_1::DOUBLE AS ext_source_1 FROM loan_applications) ON COLUMNS(*) INTO NAME column_name VALUE x),
numstats AS (
  SELECT column_name, count(x) AS cnt, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS mn, max(x) AS mx,
         quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS med, quantile_cont(x, 0.75) AS q3
  FROM num GROUP BY column_name),
outl AS (
  SELECT column_name,
         count(*) FILTER (WHERE x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS iqr_out,
         count(*) FILTER (WHERE std > 0 AND abs(x - mean) / std > 3) AS z_out
  FROM num JOIN numstats USING (column_name) GROUP BY column_name),
typed AS (SELECT c.*, CASE WHEN data_type = 'BOOLEAN' THEN 'boolean'
       WHEN (data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%') AND u < 50 AND u::DOUBLE / n < 0.05 THEN 'categorical_candidate'
       WHEN (data_type IN ('BIGINT', 'INTEGER', 'SMALLINT', 'TINYINT', 'DOUBLE', 'FLOAT') OR data_type LIKE 'DECIMAL%') THEN 'numeric'
       WHEN data_type IN ('DATE', 'TIMESTAMP', 'TIMESTAMP WITH TIME ZONE') THEN 'datetime'
       WHEN data_type = 'VARCHAR' THEN 'text' ELSE 'unknown' END AS sem, 100.0 * missing / n AS mpct FROM colstats c),
counts AS (SELECT column_name, v, count(*) AS cnt FROM cells WHERE v IS NOT NULL GROUP BY column_name, v),
top3 AS (
  SELECT column_name, string_agg(v || ' (' || printf('%.1f', 100.0 * cnt / nn) || '%)', ', ' ORDER BY rk) AS tops
  FROM (SELECT k.column_name, k.v, k.cnt, t.n - t.missing AS nn,
               row_number() OVER (PARTITION BY k.column_name ORDER BY k.cnt DESC, k.v) AS rk
        FROM counts k JOIN typed t USING (column_name))
  WHERE rk <= 3 GROUP BY column_name)
SELECT t.column_name,
       t.column_name || ': ' || t.sem || ' column, ' || printf('%.1f', t.mpct) || '% missing, ' || t.u || ' unique values.'
       || CASE WHEN t.sem = 'numeric' AND s.cnt > 0
               THEN ' Range [' || s.mn::VARCHAR || ', ' || s.mx::VARCHAR || '], mean=' || printf('%.2f', s.mean) || '.'
               WHEN t.sem IN ('text', 'categorical_candidate') AND t.u::DOUBLE / t.n > 0.95
               THEN ' Looks like an ID column (almost all unique).'
               WHEN t.sem IN ('text', 'categorical_candidate') AND p.tops IS NOT NULL
               THEN ' Top values: ' || p.tops || '.'
               ELSE '' END AS description
FROM typed t LEFT JOIN numstats s USING (column_name) LEFT JOIN top3 p USING (column_name)
