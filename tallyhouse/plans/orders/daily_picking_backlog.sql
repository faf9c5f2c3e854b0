WITH days AS (
    SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY)) AS midnight FROM sales_orders
), sized AS (
    SELECT *, (SELECT sum(quantity) FROM order_lines WHERE order_lines.order_id = sales_orders.order_id) AS units
    FROM sales_orders
), placed AS (
    SELECT *, picking_completed_when IS NULL OR picking_completed_when > midnight AS waiting
    FROM days JOIN sized ON order_date <= midnight
)
SELECT CAST(midnight AS DATE) AS calendar_date,
       count(*) FILTER (order_date = midnight) AS orders_placed,
       count(*) FILTER (waiting) AS orders_waiting,
       CAST(coalesce(sum(units) FILTER (waiting), 0) AS BIGINT) AS units_waiting
FROM placed
GROUP BY midnight
