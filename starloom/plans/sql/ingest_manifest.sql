WITH w AS (
  SELECT 'address' AS table_name, count(*) AS n FROM (SELECT DISTINCT address_id, checked_at, row_seq FROM address WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'counterparty', count(*) FROM (SELECT DISTINCT counterparty_id, checked_at, row_seq FROM counterparty WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'currency', count(*) FROM (SELECT DISTINCT currency_id, checked_at, row_seq FROM currency WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'department', count(*) FROM (SELECT DISTINCT department_id, checked_at, row_seq FROM department WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'design', count(*) FROM (SELECT DISTINCT design_id, checked_at, row_seq FROM design WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'staff', count(*) FROM (SELECT DISTINCT staff_id, checked_at, row_seq FROM staff WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'sales_order', count(*) FROM (SELECT DISTINCT sales_order_id, checked_at, row_seq FROM sales_order WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'purchase_order', count(*) FROM (SELECT DISTINCT purchase_order_id, checked_at, row_seq FROM purchase_order WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'payment_type', count(*) FROM (SELECT DISTINCT payment_type_id, checked_at, row_seq FROM payment_type WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'transaction', count(*) FROM (SELECT DISTINCT transaction_id, checked_at, row_seq FROM txn WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00')
  UNION ALL SELECT 'payment', count(*) FROM (SELECT DISTINCT payment_id, checked_at, row_seq FROM payment WHERE checked_at > TIMESTAMP '2025-06-01 00:00:00' AND checked_at <= TIMESTAMP '2025-07-01 00:00:00'))
SELECT table_name, n::BIGINT AS row_count, n > 0 AS has_new_rows, TIMESTAMP '2025-07-01 00:00:00' AS checked_at FROM w
