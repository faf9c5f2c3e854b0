WITH sortable AS (SELECT *, lower(rtrim(stock_item_name, ' ')) AS sort_name, sort_name[1] AS initial FROM stock_items)
SELECT stock_item_id, stock_item_name,
       row_number() OVER (PARTITION BY initial ORDER BY sort_name, stock_item_id) AS number_in_initial,
       count(*) OVER () AS item_count,
       count(*) OVER (PARTITION BY initial) AS initial_count,
       lead(stock_item_id) OVER by_name AS next_id,
       lag(stock_item_id) OVER by_name AS previous_id,
       coalesce(lag(stock_item_name, 2) OVER by_name, 'No items') AS name_two_back,
       ntile(30) OVER (ORDER BY typical_weight_per_unit NULLS FIRST, stock_item_id) AS weight_group
FROM sortable
WINDOW by_name AS (ORDER BY sort_name, stock_item_id)
ORDER BY sort_name, stock_item_id
