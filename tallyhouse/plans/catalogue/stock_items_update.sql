SELECT * REPLACE (
    7 AS lead_time_days, round(CAST(unit_price AS DECIMAL(28,2)) * 1.05, 2) AS unit_price, 2 AS last_edited_by
)
FROM stock_items
WHERE is_chiller_stock AND stock_items.lead_time_days > 7
UNION ALL
SELECT * FROM stock_items WHERE (is_chiller_stock AND lead_time_days > 7) IS NOT TRUE
