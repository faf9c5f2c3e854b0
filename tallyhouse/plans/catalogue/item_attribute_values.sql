UNPIVOT (
    SELECT stock_item_id,
           CAST(COLUMNS('brand|quantity_per_outer|typical_weight|lead_time_days|tax_rate|unit_price') AS VARCHAR),
           CAST(CAST(is_chiller_stock AS INTEGER) AS VARCHAR) AS is_chiller_stock
    FROM stock_items
)
ON COLUMNS(* EXCLUDE (stock_item_id))
INTO NAME attribute_name VALUE attribute_value
