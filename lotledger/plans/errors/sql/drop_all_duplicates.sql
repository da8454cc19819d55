SELECT *
FROM error_log
QUALIFY count(*) OVER (
    PARTITION BY source_file, trace_type, manufacturer, created_at, business_name,
        formatted_supplier, lot_number, remark, hours_since_error, c_lot_number, c_item_code,
        c_quantity
) = 1
