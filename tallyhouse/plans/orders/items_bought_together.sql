WITH members AS (
    SELECT order_id, stock_item_id AS item, count(*) OVER (PARTITION BY stock_item_id) AS orders
    FROM (SELECT DISTINCT order_id, stock_item_id FROM order_lines)
)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM order_lines) / (a.orders * b.orders) AS lift
FROM members AS a JOIN members AS b ON a.order_id = b.order_id AND a.item < b.item
GROUP BY a.item, b.item, a.orders, b.orders
HAVING pair_orders >= 5
