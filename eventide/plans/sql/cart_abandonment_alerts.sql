-- Cart actions without a payment of the same user in the 30 minutes after, once these are over.
SELECT DISTINCT seq, name, ts_ms
FROM cart_actions c
WHERE action = 'cart' AND ts_ms + 1800000 < (SELECT max(ts_ms) FROM cart_actions)
  AND NOT EXISTS (
    SELECT 1 FROM cart_actions p
    WHERE p.action = 'pay' AND p.name = c.name AND p.ts_ms BETWEEN c.ts_ms AND c.ts_ms + 1800000
  )
