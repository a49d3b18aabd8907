WITH d AS (SELECT (SELECT count(*) FROM installment_payments) AS n,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM installment_payments)) AS u)
SELECT n - u AS duplicate_rows, 100.0 * (n - u) / n AS duplicate_pct, least(0.1 * 100.0 * (n - u) / n, 3.0) AS penalty FROM d
