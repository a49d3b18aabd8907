WITH d AS (SELECT *, paid_at::DATE AS day FROM installment_payments),
m AS (SELECT day, count(*) AS row_count, count(*) FILTER (WHERE amt_payment IS NULL) AS missing_payment,
             count(*) FILTER (WHERE amt_payment < amt_instalment) AS underpaid,
             coalesce(sum(amt_payment), 0.0) AS paid_total,
             count(*) FILTER (WHERE loaded_at > paid_at + INTERVAL 24 HOUR) AS late_rows
      FROM d GROUP BY day),
r AS (SELECT day, count(*) AS n FROM (SELECT DISTINCT * FROM d) GROUP BY day)
SELECT m.day::TIMESTAMP AS window_start, m.row_count, m.missing_payment, m.row_count - r.n AS repeated_rows,
       m.underpaid, m.paid_total, m.late_rows
FROM m JOIN r USING (day)
