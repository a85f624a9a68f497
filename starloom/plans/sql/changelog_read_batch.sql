SELECT DISTINCT * FROM sales_order WHERE checked_at = (SELECT max(checked_at) FROM sales_order)
