WITH a AS (SELECT t.sk_id_curr,
       coalesce(avg(t.sk_id_prev), 0.0) AS sk_id_prev_mean, coalesce(sqrt(sum((t.sk_id_prev - m.sk_id_prev_avg) ^ 2) / nullif(count(t.sk_id_prev) - 1, 0)), 0.0) AS sk_id_prev_std, coalesce(min(t.sk_id_prev)::DOUBLE, 0.0) AS sk_id_prev_min, coalesce(max(t.sk_id_prev)::DOUBLE, 0.0) AS sk_id_prev_max,
       coalesce(avg(t.num_instalment_version), 0.0) AS num_instalment_version_mean, coalesce(sqrt(sum((t.num_instalment_version - m.num_instalment_version_avg) ^ 2) / nullif(count(t.num_instalment_version) - 1, 0)), 0.0) AS num_instalment_version_std, coalesce(min(t.num_instalment_version)::DOUBLE, 0.0) AS num_instalment_version_min, coalesce(max(t.num_instalment_version)::DOUBLE, 0.0) AS num_instalment_version_max,
       coalesce(avg(t.num_instalment_number), 0.0) AS num_instalment_number_mean, coalesce(sqrt(sum((t.num_instalment_number - m.num_instalment_number_avg) ^ 2) / nullif(count(t.num_instalment_number) - 1, 0)), 0.0) AS num_instalment_number_std, coalesce(min(t.num_instalment_number)::DOUBLE, 0.0) AS num_instalment_number_min, coalesce(max(t.num_instalment_number)::DOUBLE, 0.0) AS num_instalment_number_max,
       coalesce(avg(t.days_instalment), 0.0) AS days_instalment_mean, coalesce(sqrt(sum((t.days_instalment - m.days_instalment_avg) ^ 2) / nullif(count(t.days_instalment) - 1, 0)), 0.0) AS days_instalment_std, coalesce(min(t.days_instalment)::DOUBLE, 0.0) AS days_instalment_min, coalesce(max(t.days_instalment)::DOUBLE, 0.0) AS days_instalment_max,
       coalesce(avg(t.days_entry_payment), 0.0) AS days_entry_payment_mean, coalesce(sqrt(sum((t.days_entry_payment - m.days_entry_payment_avg) ^ 2) / nullif(count(t.days_entry_payment) - 1, 0)), 0.0) AS days_entry_payment_std, coalesce(min(t.days_entry_payment)::DOUBLE, 0.0) AS days_entry_payment_min, coalesce(max(t.days_entry_payment)::DOUBLE, 0.0) AS days_entry_payment_max,
       coalesce(avg(t.amt_instalment), 0.0) AS amt_instalment_mean, coalesce(sqrt(sum((t.amt_instalment - m.amt_instalment_avg) ^ 2) / nullif(count(t.amt_instalment) - 1, 0)), 0.0) AS amt_instalment_std, coalesce(min(t.amt_instalment)::DOUBLE, 0.0) AS amt_instalment_min, coalesce(max(t.amt_instalment)::DOUBLE, 0.0) AS amt_instalment_max,
       coalesce(avg(t.amt_payment), 0.0) AS amt_payment_mean, coalesce(sqrt(sum((t.amt_payment - m.amt_payment_avg) ^ 2) / nullif(count(t.amt_payment) - 1, 0)), 0.0) AS amt_payment_std, coalesce(min(t.amt_payment)::DOUBLE, 0.0) AS amt_payment_min, coalesce(max(t.amt_payment)::DOUBLE, 0.0) AS amt_payment_max
FROM installment_payments t JOIN (SELECT sk_id_curr, avg(sk_id_prev) AS sk_id_prev_avg, avg(num_instalment_version) AS num_instalment_version_avg, avg(num_instalment_number) AS num_instalment_number_avg, avg(days_instalment) AS days_instalment_avg, avg(days_entry_payment) AS days_entry_payment_avg, avg(amt_instalment) AS amt_instalment_avg, avg(amt_payment) AS amt_payment_avg FROM installment_payments GROUP BY sk_id_curr) m ON t.sk_id_curr = m.sk_id_curr
GROUP BY t.sk_id_curr)
SELECT t.*, a.* EXCLUDE (sk_id_curr) FROM installment_payments t LEFT JOIN a ON t.sk_id_curr = a.sk_id_curr
