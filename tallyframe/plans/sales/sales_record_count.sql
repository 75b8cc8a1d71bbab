SELECT COUNT(*) AS total_records FROM order_lines
