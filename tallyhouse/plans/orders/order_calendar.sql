SELECT order_line_id, order_id,
       day(order_date) || ' ' || ['января', 'февраля', 'марта', 'апреля', 'мая', 'июня', 'июля', 'августа',
           'сентября', 'октября', 'ноября', 'декабря'][month(order_date)] || ' ' || year(order_date) || ' г.'
           AS order_date_text,
       ['Январь', 'Февраль', 'Март', 'Апрель', 'Май', 'Июнь', 'Июль', 'Август',
           'Сентябрь', 'Октябрь', 'Ноябрь', 'Декабрь'][month(order_date)] AS month_name,
       quarter(order_date) AS order_quarter,
       CASE WHEN month(order_date) <= 4 THEN 1 WHEN month(order_date) <= 8 THEN 2 ELSE 3 END AS year_third,
       customer_name
FROM order_lines JOIN sales_orders USING (order_id) JOIN customer_accounts USING (customer_id)
WHERE picking_completed_when IS NOT NULL AND (unit_price > 100 OR quantity > 20)
ORDER BY order_quarter, year_third, order_date_text, order_line_id
