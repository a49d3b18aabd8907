SELECT * FROM card_balances
QUALIFY row_number() OVER (PARTITION BY sk_id_prev, months_balance ORDER BY snapshot_at DESC) = 1
