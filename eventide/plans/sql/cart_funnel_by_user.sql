-- Per user, orders paired with earlier cart actions and payments with earlier orders, each used once.
WITH k AS (SELECT DISTINCT seq, name, action, ts_ms FROM cart_actions WHERE action IN ('cart', 'order', 'pay')),
s AS (
  SELECT *, sum(CASE action WHEN 'order' THEN 1 WHEN 'cart' THEN -1 ELSE 0 END) OVER w AS o,
         sum(CASE action WHEN 'pay' THEN 1 WHEN 'order' THEN -1 ELSE 0 END) OVER w AS p
  FROM k WINDOW w AS (PARTITION BY name ORDER BY ts_ms, seq ROWS UNBOUNDED PRECEDING)
),
u AS (
  SELECT name, count(*) FILTER (action = 'cart') AS carts, count(*) FILTER (action = 'order') AS orders,
         count(*) FILTER (action = 'pay') AS pays, greatest(max(o), 0) AS o, greatest(max(p), 0) AS p
  FROM s GROUP BY name
)
SELECT name, carts, orders, pays, CAST(orders - o AS BIGINT) AS carts_ordered, CAST(pays - p AS BIGINT) AS orders_paid,
       (orders - o) / nullif(carts, 0) AS cart_to_order, (pays - p) / nullif(orders, 0) AS order_to_pay
FROM u
