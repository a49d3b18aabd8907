SELECT * REPLACE (CASE WHEN isfinite(amt_balance) THEN amt_balance END AS amt_balance,
                  CASE WHEN isfinite(amt_drawings_current) THEN amt_drawings_current END AS amt_drawings_current,
                  CASE WHEN isfinite(amt_payment_current) THEN amt_payment_current END AS amt_payment_current),
       CASE WHEN isfinite(amt_payment_current / amt_balance) THEN amt_payment_current / amt_balance END AS payment_ratio
FROM card_balances
