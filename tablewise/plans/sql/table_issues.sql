WITH d AS (SELECT (SELECT count(*) FROM card_balances) AS n,
                  (SELECT count(*) FROM (SELECT DISTINCT * FROM card_balances)) AS u)
SELECT 'duplicate_rows' AS issue, n - u AS duplicate_rows, 100.0 * (n - u) / n AS duplicate_pct,
       'High duplicate rows (' || printf('%.2f', 100.0 * (n - u) / n) || '%) — consider dropping duplicates' AS note
FROM d WHERE n - u > 0
